import hashlib
import random

import numpy as np
import pytest

from marketlens.llm.periodic_runs import (LEAST_WORDS, MODULUS, find_runs, occurrences, periodic_runs, restore, run_digests,
                                          transform)

from .texts import documents, prose


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run of a text, period by period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if length >= max(LEAST_WORDS, 3 * period) and not any(
                    stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_words(pick: random.Random) -> list[int]:
    """Made-up texts of numbers: stretches of chance, of periods and of periods within periods."""
    words = []
    for _ in range(pick.randrange(6)):
        part = [pick.randrange(pick.choice([2, 3, 500])) for _ in range(pick.randrange(1, 40))]
        part = part * pick.randrange(1, 7)
        if pick.random() < 0.3:
            part = (part + [pick.randrange(3)]) * pick.randrange(2, 5)
        words += part[:pick.randrange(len(part) + 1)]
    return words


def test_transform_is_undone():
    rows = np.random.default_rng(1).integers(0, MODULUS, (3, 64))
    assert (restore(transform(rows)) == rows).all()


def test_blocks_are_found_again():
    values = np.random.default_rng(2).integers(0, 2, 400)
    starts, distances = occurrences(values, np.arange(0, 392, 8), 8, 1, 15)
    expected = {(s, d) for s in range(0, 392, 8) for d in range(1, 16)
                if s + d + 8 <= 400 and (values[s:s + 8] == values[s + d:s + d + 8]).all()}
    inside = starts + distances + 8 <= 400
    assert set(zip(starts[inside].tolist(), distances[inside].tolist())) == expected and expected


@pytest.mark.parametrize("seed", range(30))
def test_runs_are_those_of_a_plain_search(seed):
    pick = random.Random(seed)
    texts = [repeating_words(pick) for _ in range(25)] + [[7] * 200, [], [1, 2] * 60]
    ends = np.cumsum([len(t) for t in texts])
    expected = [(int(end) - len(t) + start, length, period) for t, end in zip(texts, ends) for start, length, period in plain_runs(t)]
    words = np.array([w for t in texts for w in t], np.uint64)
    assert find_runs(words * np.uint64(0x9E3779B97F4A7C15), ends) == expected


def test_texts_of_any_kind(spark):
    say = "buy it now "
    rows = [(1, prose(1, 300)), (2, "a\tb \n" + say * 10 + "end"), (3, None), (4, ""), (4, ""), (None, say * 9), (5, "x " * 100_000),
            (6, prose(2, 40) + " " + (prose(3, 2000) + " ") * 4)]
    found = run_digests(periodic_runs(documents(spark, rows))).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    empty = hashlib.sha256(b"").hexdigest()
    for doc_id, text in rows:
        words, row = (text or "").split(), by_id[doc_id]
        runs = plain_runs(words) if len(words) < 5000 else [(0, 100_000, 1)] if doc_id == 5 else None
        if runs is None:
            assert (row.n_runs, row.length, row.period) == (1, 8000, 2000)
            runs = [(row.start, 8000, 2000)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row.n_runs == len(runs)
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        if runs:
            best = max(runs, key=lambda r: (r[1] / r[2], -r[0]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (*best, 1000 * best[1] // best[2])
        else:
            assert row.start is None and row.exponent_milli is None
    assert by_id[3].collapsed_sha256 == empty and by_id[1].n_runs == 0


def test_empty_table(spark):
    assert run_digests(periodic_runs(documents(spark, [(1, "x")]).where("false"))).count() == 0
