"""Finding credentials in texts by their form and by their entropy.

Three kinds of secrets have a form of their own: assignments to names such as
``password``, cloud access keys and long hexadecimal strings. Others only look
random. For these, a window slides over each unbroken string of key characters;
the counts of the characters in it, and with them its Shannon entropy, are
updated for the character that enters and the one that leaves. A string is
reported if its most random window reaches the bound of its character class and
no allow-list pattern explains it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .expressions import let, pattern_spans

# kind: (pattern, group whose length counts, least length)
SECRET_FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
ENTROPY_KIND = "entropy"
WINDOW = 20
KEY_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW
# Least bits for each character in a window, by the characters that a string has.
ENTROPY_BOUNDS = ((r"^[0-9A-Fa-f-]+$", 3.0), (r"^[0-9A-Za-z]+$", 3.7), (r"", 3.8))
# Strings that look random but aren't secret.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^[^0-9]*$",  # no digit: long words, rows of marks
    r"^[^A-Za-z]*$",  # no letter: numbers, dates
)
# Words and numbers joined by marks aren't secret either: a letter never stands next to a digit.
JOINT, MIXED = r"[-_/+=]", r"[A-Za-z][0-9]|[0-9][A-Za-z]"


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row."""

    def slide(codes, n_codes):
        start = F.struct(F.array_repeat(F.lit(0), n_codes).alias("counts"), F.lit(0.0).alias("weight"),
                         F.lit(0.0).alias("best"))

        def step(seen, i):
            enters, leaves = F.get(codes, i), F.get(codes, i - window)
            before = F.get(seen["counts"], enters)
            had = F.get(seen["counts"], leaves) + (leaves == enters).cast("int")
            weight = seen["weight"] + _weight(before + 1) - _weight(before) + F.coalesce(
                _weight(had - 1) - _weight(had), F.lit(0.0))
            counts = F.transform(seen["counts"], lambda count, code: count + (code == enters).cast("int")
                                 - F.coalesce((code == leaves).cast("int"), F.lit(0)))
            return let(weight, lambda weight: F.struct(
                counts.alias("counts"), weight.alias("weight"),
                F.when(i >= window - 1, F.greatest(seen["best"], math.log2(window) - weight / window))
                .otherwise(seen["best"]).alias("best")))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda seen: seen["best"])

    def coded(characters):
        return let(F.array_distinct(characters), lambda distinct: let(
            F.transform(characters, lambda c: (F.array_position(distinct, c) - 1).cast("int")),
            lambda codes: slide(codes, F.size(distinct))))

    return let(F.split(string, ""), coded)


def _looks_random(string: Column) -> Column:
    allowed = string.rlike(JOINT) & ~string.rlike(MIXED)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    bound = F.coalesce(*(F.when(string.rlike(pattern), F.lit(least)) for pattern, least in ENTROPY_BOUNDS))
    return F.when(allowed, False).otherwise(window_entropy(string) >= bound)


def _spans(text: Column, kind: str, pattern: str, rank: int, keep) -> Column:
    return F.transform(F.filter(pattern_spans(text, pattern), lambda s: keep(s["match"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its secrets: arrays ``formed`` and ``random``.

    Their elements have ``start``, ``end`` (code points, end exclusive) and
    ``kind``. ``random`` leaves out strings that overlap a formed secret. A null
    text has no secrets; repeated rows and null ids stay; other columns are left out.
    """
    text = F.col("text")
    formed = []
    for rank, (kind, (pattern, group, least)) in enumerate(SECRET_FORMS.items()):
        formed.append(_spans(text, kind, pattern, rank, lambda match, p=pattern, g=group, n=least:
                             F.char_length(F.regexp_extract(match, p, g)) >= n))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", F.array_sort(F.concat(*formed)).alias("formed"),
                     _spans(text, ENTROPY_KIND, KEY_STRING, len(formed), _looks_random).alias("random")))
    return found.withColumn("random", F.filter("random", lambda r: ~F.exists(
        "formed", lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"]))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(found: DataFrame) -> DataFrame:
    """Secrets as text: counts by kind, and spans written ``kind:start:end``."""
    kinds = F.transform("formed", lambda s: s["kind"])
    counts = [(F.size("formed") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in SECRET_FORMS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("formed")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("formed", "random"))).alias("spans"),
                        F.size("random").cast("long").alias(f"n_{ENTROPY_KIND}"))


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all stored documents."""
    return secret_spans(find_secrets(read_table(spark, folder, "documents")))
