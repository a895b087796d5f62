import random
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import spelling_variants as variants
from marketlens.llm.spelling_variants import letter_runs, spelling_variants
from marketlens.llm.word_index import DELIMITER, WordIndex, suffix_order

from .texts import documents


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def made_up_words(seed: int, n: int, letters: str, sizes=(3, 9)) -> list[str]:
    pick = random.Random(seed)
    return sorted({"".join(pick.choice(letters) for _ in range(pick.randrange(*sizes))) for _ in range(n)}, key=hash)


def plain_variants(counts: Counter, least_letters: int, least_count: int, ratio: int) -> dict:
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in forms.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        while w in forms:
            w = forms[w]
        return w

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_suffixes_are_sorted_up_to_their_delimiter():
    text = DELIMITER.join(made_up_words(1, 40, "ab")) + DELIMITER
    codes = np.array([max(0, ord(c) - 96) for c in text])
    expected = sorted(range(len(text)), key=lambda i: (text[i:text.index(DELIMITER, i) + 1], i))
    assert suffix_order(codes).tolist() == expected


@pytest.mark.parametrize("letters", ["ab", "abcd", "abcdeéøÿ"])
def test_index_finds_all_words_with_an_error_before_the_exact_part(letters):
    words, queries = made_up_words(2, 300, letters), made_up_words(3, 200, letters + "z")
    exact = np.array([len(q) - len(q) // 2 for q in queries])
    found = WordIndex(words).near_words(queries, exact)
    expected = {(i, j) for i, q in enumerate(queries) for j, w in enumerate(words)
                if one_letter_apart(q, w) and w.endswith(q[len(q) // 2:])}
    assert set(zip(*(x.tolist() for x in found))) == expected and expected


def test_variants_are_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(variants, "INDEX_WORDS", 60)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)  # queries arrive in several batches
    pick = random.Random(5)
    # Chains of forms: each letter added makes a word rarer. "é" is one letter, two bytes.
    chain = {"stonewa": 5000, "stonewal": 400, "stonewall": 30, "stonewalls": 3, "éstonewa": 500}
    counts = Counter(chain) + Counter({w: pick.choice([1, 2, 5, 50, 300]) for w in made_up_words(6, 600, "abc", (2, 8))})
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling_variants(spark.createDataFrame(rows, "word string").repartition(5), 3, 2, 10).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(counts, 3, 2, 10)
    assert len(found) == len({r.word for r in found})
    assert {r.word: r.root for r in found}["stonewalls"] == "stonewa"


def test_words_of_documents(spark):
    docs = documents(spark, [(1, "Été, l'ÉTÉ x2y"), (None, "Ab ab"), (3, None), (4, ""), (4, "a" * 100_000)])
    found = Counter((r.doc_id, r.word) for r in letter_runs(docs).collect())
    assert found == {(1, "Été"): 1, (1, "l"): 1, (1, "ÉtÉ"): 1, (1, "x"): 1, (1, "y"): 1,
                     (None, "ab"): 2, (4, "a" * 100_000): 1}


def test_no_words_and_long_ones(spark):
    words = spark.createDataFrame([("b" * 20_000,)] * 2 + [("b" * 20_001,)] * 20, "word string")
    assert spelling_variants(words.where("false")).count() == 0
    found = {len(r.word): r for r in spelling_variants(words).collect()}
    assert found[20_000].form == "b" * 20_001 and found[20_001].n_near == 1 and found[20_001].form is None
