import random

import numpy as np
import pytest

from marketlens.llm.near_duplicates import distinct_documents, linked_sets, near_duplicates, sketch
from marketlens.sources.tables import read_table

from .texts import documents, prose


def plain_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows, percent):
    """Smallest id reachable, by comparing every pair."""
    sets = [plain_shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for (doc_id, _), x in zip(rows, label):
        if doc_id is not None:
            smallest[x] = min(doc_id, smallest.get(x, doc_id))
    return sorted(((d, len(s), smallest.get(x)) for (d, _), s, x in zip(rows, sets, label)), key=str)


def edited(text, seed, edits):
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"changed{pick.random()}"
    return " ".join(words)


def check(df, percent):
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    got = near_duplicates(df, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == plain_components(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_components_match_comparing_all_pairs(spark):
    base = [prose(i, 300) for i in range(6)]
    texts = [edited(base[i % 6], i, i // 12) for i in range(120)]
    texts += ["", None, " \n", "one two", "One  two", "one two three", base[0].upper()]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (rows[5][0], base[2]), (None, base[1]), (None, prose(99, 50))]
    check(documents(spark, rows), 85)


def test_stored_documents(spark, data_root):
    check(read_table(spark, f"{data_root}/sf0.001", "documents"), 85)


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 200)
    df = documents(spark, [(4, text), (2, text + " more"), (9, prose(2, 200)), (7, text)])
    kept = distinct_documents(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 9]
    assert distinct_documents(df.limit(0)).count() == 0


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    a, b, c, d = (prose(i, 200) for i in range(4))
    rows = [(1, a), (1, a), (1, a + " more"), (5, a), (None, b), (None, b), (None, b + " more"), (None, c), (3, c), (3, d), (6, ""), (6, "")]
    kept = [(r.doc_id, r.text) for r in distinct_documents(documents(spark, rows)).collect()]
    assert sorted(((i, t.removesuffix(" more")) for i, t in kept), key=str) == sorted(
        [(1, a), (None, b), (3, c), (3, d), (6, ""), (6, "")], key=str)


def test_blocks_compare_only_across(spark):
    sets = [np.arange(i, i + 100, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for i in (0, 3, 500, 1, 502)]
    sets = [np.sort(s) for s in sets]
    assert linked_sets(sets, 85).tolist() == [0, 0, 2, 0, 2]
    assert linked_sets(sets, 85, split=3).tolist() == [0, 0, 2, 0, 2]


def test_registers_merge_and_agree_as_often_as_sets_overlap():
    pick = np.random.default_rng(1)
    a, b = pick.integers(0, 1 << 63, 900, np.uint64), pick.integers(0, 1 << 63, 100, np.uint64)
    union = sketch(np.concatenate([a, b]))
    assert (union == np.maximum(sketch(a), sketch(b))).all()
    assert (union == sketch(a)).mean() == pytest.approx(0.9, abs=0.08)
