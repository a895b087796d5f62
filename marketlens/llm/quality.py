"""Judging documents by how far their letters and words are from ordinary prose.

Besides plain counts, each document gets two histograms: the classes of its
characters, and its language's most common words. Their Jensen-Shannon distance
to the references below tells running text from tables, shouting, mark-up debris
and word lists. Histograms of few words scatter, so each comparison has a least
number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .expressions import let

SPACE = r"\x20\x09-\x0D"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

# Shares of characters outside white space in ordinary prose.
CHARACTER_CLASSES = {r"\p{Ll}+": "lower", r"\p{Lu}+": "upper", r"[\p{L}\p{M}]+": "other_letter",
                     r"\p{N}+": "digit", r"""[.,;:!?'"()\p{Pd}‘-„«»¿¡]+""": "punctuation"}
CHARACTER_SHARES = {
    "en": (0.92, 0.03, 0.0, 0.01, 0.035, 0.005), "de": (0.89, 0.06, 0.0, 0.01, 0.035, 0.005),
    "fr": (0.92, 0.03, 0.0, 0.01, 0.035, 0.005), "es": (0.92, 0.03, 0.0, 0.01, 0.035, 0.005),
}
# Shares of the most common words among all words.
WORD_SHARES = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.028, "to": 0.026, "a": 0.022, "in": 0.021, "is": 0.011, "that": 0.011},
    "de": {"der": 0.032, "die": 0.031, "und": 0.026, "in": 0.019, "den": 0.012, "von": 0.010, "zu": 0.010, "das": 0.010},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.022, "et": 0.021, "les": 0.020, "des": 0.017, "en": 0.013, "un": 0.011},
    "es": {"de": 0.062, "la": 0.038, "que": 0.029, "el": 0.028, "en": 0.026, "y": 0.025, "a": 0.020, "los": 0.016},
}
# How far prose may be from its nearest reference: in its characters, and on the mean of both histograms.
MOST_CHARACTER_DISTANCE, CHARACTER_LEAST_WORDS = 0.3, 50
MOST_MEAN_DISTANCE, MEAN_LEAST_WORDS = 0.2, 100


def jensen_shannon(shares: list[Column], reference: tuple[float, ...]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram to a reference."""
    def part(x, y):
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = [part(p, F.lit(q)) + part(F.lit(q), p) for p, q in zip(shares, reference)]
    return F.sqrt(F.greatest(sum(terms[1:], terms[0]) / 2, F.lit(0.0)))


def _repeated_words(words: Column) -> Column:
    """Words in any three-word window that the text has more than once."""
    def covered(windows):
        placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
        return let(placed, lambda placed: F.size(F.array_distinct(F.flatten(F.transform(F.filter(
            placed, lambda x, i: F.coalesce(x["window"] == F.get(placed, i - 1)["window"], F.lit(False))
            | F.coalesce(x["window"] == F.get(placed, i + 1)["window"], F.lit(False))),
            lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return let(windows, lambda windows: F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows))
               .otherwise(0)).cast("long")


def _character_counts(letters: Column) -> Column:
    """How many characters of each class, and how many of none."""
    counts, left = [], letters

    def strip(left, patterns, counts):
        if not patterns:
            return F.array(*counts, F.char_length(left))
        return let(F.regexp_replace(left, patterns[0], ""), lambda rest: strip(
            rest, patterns[1:], [*counts, F.char_length(left) - F.char_length(rest)]))

    return strip(left, list(CHARACTER_CLASSES), counts)


def _common_words(text: Column) -> Column:
    """The text's common words of any language, in lower case and without punctuation around them."""
    known = "|".join(sorted({word for shares in WORD_SHARES.values() for word in shares}))
    return F.regexp_extract_all(F.lower(text), F.lit(
        rf"""(?<![^\s"'(])({known})(?![^\s.,;:!?"')])"""), F.lit(1))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, lang) as struct ``row``, with its counts and verdict.

    ``kept`` is false for documents under 50 words, those of which more than half
    the words stand in repeated three-word windows, and those whose nearest
    language reference is still far away. A document in a language without a
    reference is judged by the counts alone; a null ``lang`` may be any. A null
    text has no words. Rows are judged one by one, so repeated rows and null ids
    stay, and ``row`` keeps all other columns whatever their names.
    """
    text, words, n_words = F.col("text"), F.col("words"), F.col("n_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = (
        docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.col("lang"))
        .withColumn("words", F.array_remove(F.split(text, f"[{SPACE}]+"), ""))
        .select("row", "lang", F.size(words).cast("long").alias("n_words"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).alias("n_repeat_words"),
                _character_counts(F.array_join(words, "")).alias("characters"),
                _common_words(text).alias("common")))
    word_chars = F.aggregate("characters", F.lit(0), lambda total, n: total + n)
    measured = counted.select(
        "row", "lang", "n_words", word_chars.cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        "n_repeat_words", "characters", *(
            F.array(*((F.size("common") - F.size(F.array_remove("common", word))) for word in shares)).alias(f"words_{lang}")
            for lang, shares in WORD_SHARES.items()))

    characters = [F.get("characters", i) / F.col("word_chars") for i in range(len(CHARACTER_CLASSES) + 1)]
    word_distances = []
    for lang, shares in WORD_SHARES.items():
        found = [F.get(f"words_{lang}", i) / n_words for i in range(len(shares))]
        rest = 1 - F.aggregate(f"words_{lang}", F.lit(0), lambda total, n: total + n) / n_words
        word_distances.append(jensen_shannon([*found, rest], (*shares.values(), 1 - sum(shares.values()))))
    judged = measured.select(
        "row", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(n_words > 0, F.least(*(jensen_shannon(characters, shares) for shares in CHARACTER_SHARES.values())))
        .alias("character_distance"),
        F.when(n_words > 0, F.least(*word_distances)).alias("word_distance"),
        ((n_words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * n_words)).alias("base_failed"))
    mean = (F.col("character_distance") + F.col("word_distance")) / 2
    far = ((n_words >= CHARACTER_LEAST_WORDS) & (F.col("character_distance") > MOST_CHARACTER_DISTANCE)
           | (n_words >= MEAN_LEAST_WORDS) & (mean > MOST_MEAN_DISTANCE))
    comparable = F.coalesce(F.col("lang").isin(*WORD_SHARES), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & ~(comparable & far)).drop("lang")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    # A filter on the verdict alone would be moved down to the scan, with all that the
    # verdict is computed from written out again in it. It can't pass a row number.
    numbered = judge_documents(docs).withColumn("number", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("number") >= 0)).select("row.*")


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all stored documents."""
    return (judge_documents(read_table(spark, folder, "documents"))
            .select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "character_distance", "word_distance"))
