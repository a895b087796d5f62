"""Removing lines that repeat an earlier line up to one changed, added or missing word.

Equal lines are found by their hash. For the others, each line stands for all
its variants with at most one word deleted: two lines within one word edit have
a variant in common. Only the earliest line of each variant is kept at hand, so a
template filled in a million ways makes a million rows and no pairs.

Variants number as many as words, so lines without any chance of a partner are
left out first: an edit leaves the first or the second half of a line as it was.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import staged
from ..sources.tables import read_table
from .bit_filters import join_few, likely_rows, other_rows
from .expressions import let
from .perfect_hash import mix
from .shingles import hash_words

LEAST_WORDS = 5
FULL_LINE = -1
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


class _LineHashes:
    """Hashes of word sequences inside a text, each from two prefix sums."""

    def __init__(self, words: np.ndarray):
        n = len(words) + 1
        up, self._down = np.full(n, _STEP, np.uint64), np.full(n, _BACK, np.uint64)
        up[0] = self._down[0] = 1
        up, self._down = np.multiply.accumulate(up), np.multiply.accumulate(self._down)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def without(self, start: np.ndarray, end: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The runs from start to end without one of their words."""
        rest = (self._sums[end] - self._sums[word + 1]) * np.uint64(_BACK)
        return (self._sums[word] - self._sums[start] + rest) * self._down[start]


def _place_words(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lines' words, and where each line starts and ends among them."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths)
    return hash_words(chain.from_iterable(lines)), ends - lengths, ends


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Each line's hash and the hashes of the halves that it shares with a line one edit away.

    Lines without words are left out; lines too short for edits have no halves.
    """
    def run(batches):
        for batch in batches:
            rows, columns, editable = [], [], []
            for row, text in enumerate(batch["text"]):
                words, start, end = _place_words([line.split() for line in (text.as_py() or b"").lower().split(b"\n")])
                at = np.flatnonzero(end > start)
                if not len(at):
                    continue
                start, end = start[at], end[at]
                hashes, n = _LineHashes(words), end - start
                halves = []
                for half in (n // 2, (n - 1) // 2):  # as the shorter and as the longer of two lines
                    halves += [mix(hashes.runs(start, start + half) + half.astype(np.uint64), 1),
                               mix(hashes.runs(end - half, end) + half.astype(np.uint64), 2)]
                rows.append(np.full(len(at), row))
                editable.append(n >= LEAST_WORDS)
                columns.append(np.stack([at.astype(np.uint64), mix(hashes.runs(start, end), 0), *halves]))
            if rows:
                found = np.concatenate(columns, axis=1).view(np.int64)
                row = pa.array(np.concatenate(rows))
                long = np.concatenate(editable)
                ends = np.concatenate([[0], np.cumsum(4 * long)]).astype(np.int32)
                halves = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[2:, long].T.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["text_hash"].take(row), pa.array(found[0]), pa.array(found[1]), halves],
                    ["doc_id", "text_hash", "at", "line", "halves"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, at long, line long, halves array<long>")


def _variants(texts: DataFrame) -> DataFrame:
    """The variants of the given ``lines`` of each text; the full line also has its words."""
    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                rows, columns, said = [], [], []
                for row, (text, wanted) in enumerate(zip(part["text"], part["lines"])):
                    every, at = text.as_py().lower().split(b"\n"), wanted.values.to_numpy()
                    lines = [every[i].split() for i in at]
                    words, start, end = _place_words(lines)
                    hashes, n = _LineHashes(words), end - start
                    # Each line as it is, then without its first word, its second, and so on.
                    line, deleted = np.repeat(np.arange(len(at)), n + 1), np.concatenate([np.arange(-1, k) for k in n])
                    whole = hashes.runs(start, end)
                    cut = hashes.without(start[line], end[line], start[line] + np.maximum(deleted, 0))
                    rows.append(np.full(len(line), row))
                    columns.append(np.stack([at[line], mix(whole, 0)[line].view(np.int64),
                                             np.where(deleted < 0, whole[line], cut).view(np.int64), deleted]))
                    for own in lines:
                        said += [b" ".join(own), *[None] * len(own)]
                row, found = pa.array(np.concatenate(rows)), np.concatenate(columns, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(row), part["text_hash"].take(row), *map(pa.array, found), pa.array(said, pa.binary())],
                    ["doc_id", "text_hash", "at", "line", "variant", "deleted", "words"])

    return texts.mapInArrow(run, "doc_id long, text_hash long, at long, line long, variant long, deleted long, words binary")


def within_one_edit(a: list, b: list) -> bool:
    """Whether one changed, added or missing word makes two word lists equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _near_lines(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Lines whose first occurrence is one edit away from a line that occurs earlier."""
    keys = lines.select("line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = keys.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("half")
    possible = join_few(keys, "half", shared, "shared-halves").select("line").distinct()
    wanted = staged(join_few(firsts, "line", possible, "possible-lines").select("first.*")
                    .groupBy("doc_id", "text_hash").agg(F.collect_list("at").alias("lines")), "wanted-lines")
    texts = (likely_rows(docs, "text_hash", wanted).alias("d").join(wanted.alias("w"), same_row("d", "w"))
             .select("d.doc_id", "d.text_hash", "text", "lines"))
    found = staged(_variants(texts), "line-variants")
    full = F.col("deleted") == FULL_LINE
    words = found.where(full).select("line", "words")
    # Most variants belong to one line alone.
    common = found.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1").select("variant")
    variants = staged(join_few(found, "variant", common, "common-variants").select(
        "variant", "deleted", "line", F.struct("doc_id", "at", "text_hash", "line").alias("place")), "shared-variants")

    # With the same word deleted, or none on one side, two lines are one edit apart.
    by_place = variants.groupBy("variant", "deleted").agg(F.min("place").alias("first"))
    by_variant = by_place.groupBy("variant").agg(F.min(F.when(full, F.col("first"))).alias("first_full"),
                                                 F.min(F.when(~full, F.col("first"))).alias("first_cut"))
    earliest = by_place.join(by_variant, "variant").select(
        "variant", "deleted", F.when(full, F.col("first_cut")).otherwise(F.least("first", "first_full")).alias("earlier"))
    pairs = (variants.join(earliest, ["variant", "deleted"]).where(F.col("earlier") < F.col("place"))
             .select("line", F.col("earlier.line").alias("earlier")).distinct())

    def confirm(batches):
        for batch in batches:
            near = [within_one_edit(a.as_py().split(), b.as_py().split()) for a, b in zip(batch["words"], batch["others"])]
            yield pa.RecordBatch.from_arrays([batch["line"].filter(pa.array(near, pa.bool_()))], ["line"])

    return (pairs.join(words, "line").join(words.toDF("earlier", "others"), "earlier").select("line", "words", "others")
            .mapInArrow(confirm, "line long").distinct())


def same_row(a: str, b: str):
    """Join condition for rows of documents; ids may be null or repeat, so the text's hash goes with them."""
    return (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash")) & F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per text of ``docs`` (doc_id long, text) the numbers of its ``repeated`` lines, from 0.

    A line is repeated if a line equal to it or one word edit away stands earlier,
    in a document with a smaller doc_id (nulls come first) or further up in the
    same one. Words are compared without regard to A-Z's case and the white space
    between them. Lines of fewer than five words, where one word may say
    everything, are repeated only if equal; lines without words never are. Texts
    without repeated lines are left out. Returns ``doc_id``, ``text_hash`` and
    ``repeated``; repeated rows share one result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    lines = staged(_hash_lines(docs), "lines")
    place = F.struct("doc_id", "at", "text_hash")
    firsts = staged(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "first-lines")
    near = _near_lines(docs, lines, firsts).withColumn("near", F.lit(True))
    known = firsts.join(near, "line", "left").where("near or copies > 1")
    return (join_few(lines, "line", known, "known-lines").where(F.col("near").isNotNull() | (place != F.col("first")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("repeated")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and rows, their texts without repeated lines.

    Null texts stay null; a text of nothing but repeated lines becomes empty.
    """
    repeated = staged(repeated_lines(docs), "repeated-lines")
    lines = F.split("text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.transform("_repeated", lambda i: i.cast("int")))
    left = let(lines, lambda lines: F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(left)
    # The original row travels as a struct, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"), F.col("doc_id").cast("long").alias("doc_id"))
    changed = (likely_rows(rows, "text_hash", repeated).alias("d").join(repeated.alias("r"), same_row("d", "r"), "left")
               .select("row.*", F.col("repeated").alias("_repeated")))
    changed = changed.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns))
    return changed.union(other_rows(rows, "text_hash", repeated).select("row.*"))


def document_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents without repeated lines."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
