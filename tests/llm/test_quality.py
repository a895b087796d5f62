import math
import re
from collections import Counter

import pytest

from marketlens.llm.quality import good_documents, jensen_shannon, judge_documents
from marketlens.sources.tables import read_table
from pyspark.sql import functions as F

from .texts import documents, prose


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def check(df):
    expected = Counter((r.doc_id, *counts(r.text or "")) for r in df.select("doc_id", "text").collect())
    rows = judge_documents(df).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept").collect()
    assert Counter(tuple(r)[:-1] for r in rows) == expected
    assert not any(r.base_failed and r.kept for r in rows)


def test_counts_match_plain_reading(spark, data_root):
    texts = ["", None, " \n\t ", "a b c a b c a b c", "\xa0 x\n\n x\nx \n x", prose(1, 400), "é " * 60 + "漢字 👍 | # <>",
             "a b a b a b a", prose(2, 60) + "\n" + prose(2, 60), "one two"]
    check(documents(spark, [*enumerate(texts), (None, texts[5]), (5, texts[5])]))
    check(read_table(spark, f"{data_root}/sf0.001", "documents"))


def test_prose_stays_and_debris_goes(spark):
    # Made-up debris: shouting, mark-up leftovers and a table.
    clean = [(i, prose(i, 300)) for i in range(20)]
    bad = [(100, " ".join(w.upper() + "!!" for w in prose(50, 300).split())),
           (101, " ".join(w + "***" for w in prose(51, 300).split())), (102, prose(52, 20))]
    df = documents(spark, clean + bad)
    kept = good_documents(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in clean]


def test_languages_without_reference_are_judged_by_counts(spark):
    text = "漢字 " + " ".join(chr(0x4E00 + i) for i in range(80))  # made up
    df = documents(spark, [(1, text)])
    assert good_documents(df).count() == 0
    assert good_documents(df.withColumn("lang", F.lit("zh"))).count() == 1
    assert good_documents(df.limit(0)).count() == 0


def test_distance_matches_its_definition(spark):
    p, q = (0.5, 0.5, 0.0), (0.1, 0.0, 0.9)
    m = [(a + b) / 2 for a, b in zip(p, q)]
    kl = lambda x: sum(a * math.log2(a / b) for a, b in zip(x, m) if a)
    got = spark.range(1).select(jensen_shannon([F.lit(x) for x in p], q)).first()[0]
    assert got == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2))
