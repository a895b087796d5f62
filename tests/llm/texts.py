"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

WORDS = ("the of and to a in is that river stone window garden paper engine quiet yellow market letter "
         "winter bridge travel simple number music").split()


def prose(seed: int, n_words: int) -> str:
    """Made-up sentences, the same for the same seed."""
    pick, out = random.Random(seed), []
    for i in range(n_words):
        word = pick.choice(WORDS) if pick.random() < 0.6 else "".join(pick.choice("abcdeilnorstu") for _ in range(7))
        out.append(word + (".\n" if i % 12 == 11 else ""))
    return " ".join(out).replace("\n ", "\n")


def documents(spark: SparkSession, rows: list[tuple]):
    """Rows of (doc_id, text) as documents, with columns whose names clash with results."""
    return spark.createDataFrame(
        [(doc_id, text, "en", 1, "x", None) for doc_id, text in rows],
        "doc_id long, text string, lang string, n_words int, kept string, length string").repartition(3)


#: Rows of every odd kind: null and empty texts, null and repeated ids, repeated rows, blanks, marks of a
#: tokenizer (made up for the test, not control tokens of a real text) and a very long text.
ODD_ROWS = [(3, prose(21, 700)), (1, None), (1, None), (2, ""), (None, "x  y\n\n z"), (None, None), (5, prose(22, 30)), (5, prose(23, 30)),
            (6, "<|endoftext|> É 日本\t\r\n "), (-7, prose(24, 60_000)), (8, prose(25, 4000)), (8, prose(25, 4000))]
