import hashlib
import math
import random
import re
from collections import Counter

import pytest

from marketlens.llm.expressions import pattern_spans, running_totals
from marketlens.llm.secrets import find_secrets, secret_spans, window_entropy
from marketlens.sources.tables import read_table
from pyspark.sql import functions as F

from .texts import documents, prose

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def formed(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def check(df):
    texts = Counter((r.doc_id, tuple(formed(r.text or ""))) for r in df.select("doc_id", "text").collect())
    got = Counter()
    for r in secret_spans(find_secrets(df)).collect():
        spans = tuple(s for s in r.spans.split(",") if s and not s.startswith("entropy"))
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [
            sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        got[r.doc_id, spans] += 1
    assert got == texts


# All credentials here are made up for the tests.
ODD = ["", None, "é👍 Password = 'abcdefghijkl-99' AKIA" + "Z9" * 9, "token=secret: abcdefghijklmnop",
       "token=short secret=short2 api_key:0123456789abcdef0123", "AKIAAKIA" + "B" * 13 + " AKIA12",
       "0123456789abcdef" * 3 + "g" + "f" * 16, "TOKEN : \"aaaaaaaaaaaa\"\npasswd=\nbbbbbbbbbbbbbb"]


def test_formed_secrets_match_plain_patterns(spark, data_root):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, ODD[2]), (2, ODD[2]), (2, ODD[2])]
    rows.append((50, " ".join(f"é secret={i:012d}xyz {prose(i, 3)}" for i in range(900))))
    check(documents(spark, rows))
    check(read_table(spark, f"{data_root}/sf0.001", "documents"))


def test_no_documents(spark):
    assert secret_spans(find_secrets(documents(spark, []))).count() == 0


def test_random_strings_are_added_and_ordinary_ones_are_not(spark):
    secret = "kX9vQ2mZr7Lp4TnB8wYc1HsD"  # made up
    rows = [(1, f"see {secret} here"), (2, "see 123e4567-e89b-12d3-a456-426614174000"), (3, "id zzzzzzzzzz1zzzzzzzzzzzzzzz"),
            (4, "see/the/garden-and-the-river/2024/10"), (5, f"token={secret}")]
    got = {r.doc_id: r.spans for r in secret_spans(find_secrets(documents(spark, rows))).collect()}
    assert got == {1: f"entropy:4:{4 + len(secret)}", 2: "", 3: "", 4: "", 5: f"assign:0:{6 + len(secret)}"}


def test_window_entropy_matches_counting_each_window(spark):
    pick = random.Random(5)
    strings = ["".join(pick.choice("ab12XYzé"[:pick.randint(1, 8)]) for _ in range(pick.randint(6, 40))) for _ in range(60)]

    def highest(s):
        windows = [Counter(s[i:i + 6]).values() for i in range(len(s) - 5)]
        return max(-sum(n / 6 * math.log2(n / 6) for n in w) for w in windows)

    df = spark.createDataFrame([(s,) for s in strings], "s string").select("s", window_entropy(F.col("s"), 6).alias("e"))
    for r in df.collect():
        assert r.e == pytest.approx(highest(r.s), abs=1e-9)


def test_running_totals(spark):
    row = spark.range(1).select(*(running_totals(F.expr(f"transform(sequence(0, {n}), x -> x * x)").cast("array<bigint>"))
                                  .alias(f"n{n}") for n in (0, 255, 256, 700)),
                                running_totals(F.array().cast("array<bigint>")).alias("none"),
                                pattern_spans(F.lit("é ab a"), "a").alias("spans")).first()
    for n in (0, 255, 256, 700):
        assert row[f"n{n}"] == [sum(x * x for x in range(i + 1)) for i in range(n + 1)]
    assert row.none == [] and [tuple(s) for s in row.spans] == [(2, 3, "a"), (5, 6, "a")]


def test_a_very_long_path_is_scanned(spark):
    # Made up: more parts than a recursive match could follow, then a credential.
    path, secret = "/".join(["part", "7"] * 100_000), "password=Xq7Lm2Vt9RkPz4"
    row = secret_spans(find_secrets(documents(spark, [(1, f"{path} {secret}")]))).first()
    assert row.n_assign == 1 and row.n_entropy == 0
