"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words that repeat with a period ``q``: words ``q`` apart
are equal, the stretch is at least three periods and 24 words long, and neither
a smaller period nor one more word on either side would do.

Runs are found by their scale. One with a period from ``b`` to ``2b`` holds a
whole block of ``b`` words, at a multiple of ``b``, that occurs again one period
later. The sums of squared differences between a block and the words after it
are zero just where it occurs again; a number-theoretic transform gives all of
them at once and exactly. Each distance found is a seed, extended word by word
as far as the period holds.

Only blocks whose every word is said again within ``2b`` words can be part of
such a run, so the transform is spared most of ordinary prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .shingles import hash_words

LEAST_WORDS, LEAST_PERIODS = 24, 3
LEAST_BLOCK = 8  # the largest block that any run of 24 words with a period below it must hold
MODULUS, GENERATOR = 998_244_353, 3  # prime; MODULUS - 1 is a multiple of 2**23
_ROW_NUMBERS = 1 << 21  # numbers transformed at a time

RUN = ("start", "length", "period")


def _powers(root: int, count: int) -> np.ndarray:
    """``root`` to the powers from 0 to ``count`` - 1."""
    found = np.ones(1, np.int64)
    while len(found) < count:
        found = np.concatenate([found, found * pow(root, len(found), MODULUS) % MODULUS])
    return found[:count]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order. Rows have a power of two as length."""
    n, half = rows.shape[1], rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turn = _powers(pow(GENERATOR, (MODULUS - 1) // (2 * half), MODULUS), half)
        rows = np.stack([(low + high) % MODULUS, (low - high) % MODULUS * turn % MODULUS], axis=2).reshape(-1, n)
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        turn = _powers(pow(GENERATOR, -(MODULUS - 1) // (2 * half), MODULUS), half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * turn % MODULUS
        rows = np.stack([(low + high) % MODULUS, (low - high) % MODULUS], axis=2).reshape(-1, n)
        half *= 2
    return rows * pow(n, -1, MODULUS) % MODULUS


def occurrences(values: np.ndarray, starts: np.ndarray, block: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of ``values`` at ``starts`` occurs again, from ``first`` to ``last`` places later.

    Returns starts and distances. Values are residues, so that unequal blocks may
    show up as well, about once in ``MODULUS`` comparisons.
    """
    width = 1 << (last - first + block - 1).bit_length()
    values = np.concatenate([values, np.zeros(first + width, np.int64)])
    squares = np.concatenate([[0], np.cumsum(values * values % MODULUS)])
    found_starts, found_distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    distances = np.arange(first, last + 1)
    for at in range(0, len(starts), step := max(1, _ROW_NUMBERS // width)):
        part = starts[at:at + step, None]
        backwards = np.zeros((len(part), width), np.int64)  # a product of transforms then sums over equal distances
        backwards[:, :block] = values[part + np.arange(block - 1, -1, -1)]
        following = values[part + first + np.arange(width)]
        products = restore(transform(backwards) * transform(following) % MODULUS)[:, block - 1:block + last - first]
        later = part + distances
        differences = (squares[part + block] - squares[part] + squares[later + block] - squares[later] - 2 * products) % MODULUS
        row, column = np.nonzero(differences == 0)
        found_starts.append(part[row, 0])
        found_distances.append(distances[column])
    return np.concatenate(found_starts), np.concatenate(found_distances)


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays of one length are equal."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at:at + step] != b[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(a)


def _has_smaller_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run's period consists of equal parts."""
    rest, factor, parts = period, 2, set()
    while rest > 1:
        factor = factor if factor * factor <= rest else rest
        if rest % factor:
            factor += 1
        else:
            parts.add(period // factor)
            rest //= factor
    return any(np.array_equal(words[start:start + period], words[start + part:start + part + period]) for part in parts)


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) in texts that follow one another in ``words`` and stop at ``ends``."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order][1:] == words[order][:-1]
    gap = np.full(n, n)
    gap[order[:-1][again]] = np.diff(order)[again]
    sizes = np.diff(ends, prepend=0)
    text_end, text_begin = np.repeat(ends, sizes), np.repeat(ends - sizes, sizes)
    gap[np.arange(n) + gap >= text_end] = n
    residues = (words % np.uint64(MODULUS)).astype(np.int64)

    runs, covered = [], np.zeros(n, np.int64)  # how far a run of a smaller scale goes on from each word
    longest = int(sizes.max(initial=0))
    block, first, last = LEAST_BLOCK, 1, LEAST_BLOCK - 1
    while LEAST_PERIODS * first <= longest:
        starts = np.arange(0, n - n % block, block)
        starts = starts[(gap[:len(starts) * block].reshape(-1, block).max(axis=1) <= last) & (covered[starts] < starts + last + block)]
        starts, distances = occurrences(residues, starts, block, first, last)
        # Inside a run of a smaller period, distances are multiples of that.
        new = covered[starts] < starts + distances + block
        found, seen = [], {}
        for start, period in sorted(zip(starts[new].tolist(), distances[new].tolist())):
            if start < seen.get(period, 0):
                continue
            begin, end = int(text_begin[start]), int(text_end[start])
            after = _agreement(words[start:end - period], words[start + period:end])
            before = _agreement(words[begin:start][::-1], words[begin + period:start + period][::-1])
            seen[period] = start + after
            length = before + after + period
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period) and not _has_smaller_period(words, start - before, period):
                found.append((start - before, length, period))
        for start, length, _ in found:
            covered[start:start + length] = np.maximum(covered[start:start + length], start + length)
        runs += found
        if first > 1:
            block *= 2
        first, last = block, 2 * block - 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, texts_at_once: int = 500) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its ``runs`` and the text ``collapsed``.

    Words are what stands between ASCII white space. ``runs`` lists word number,
    length and period, by start, then period. ``collapsed`` has the words joined
    by one space, without those that any run holds after its first period.

    A null or empty text has no runs and collapses to an empty text. Repeated
    rows and null ids stay as they are; other columns are left out.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), texts_at_once):
                part = batch.slice(at, texts_at_once)
                texts = [(text.as_py() or b"").split() for text in part["text"]]
                ends = np.cumsum([len(words) for words in texts])
                found = [[] for _ in texts]
                for start, length, period in find_runs(hash_words(word for words in texts for word in words), ends):
                    row = int(np.searchsorted(ends, start, "right"))
                    found[row].append({"start": start - int(ends[row]) + len(texts[row]), "length": length, "period": period})
                for row, runs in enumerate(found):
                    if runs:
                        kept = np.ones(len(texts[row]), bool)
                        for r in runs:
                            kept[r["start"] + r["period"]:r["start"] + r["length"]] = False
                        texts[row] = [texts[row][i] for i in np.flatnonzero(kept)]
                collapsed = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found, pa.list_(pa.struct([(c, pa.int64()) for c in RUN]))),
                     collapsed], ["doc_id", "runs", "collapsed"])

    schema = StructType([docs.schema["doc_id"], StructField("runs", ArrayType(StructType([StructField(c, LongType()) for c in RUN]))),
                         StructField("collapsed", StringType())])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _most_periods(runs: Column) -> Column:
    """The run with the most periods; of equals the first."""
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(found: DataFrame) -> DataFrame:
    """Per text the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("best", _most_periods(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
