"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

1. Each distinct shingle set gets registers: for each of many hash functions the
   smallest value, as an exponential variable, truncated to exponentially spaced
   steps. Equal registers are as likely as shared shingles.
2. Sets that agree on a whole band of registers form candidate groups.
3. Inside a group, the joint likelihood of two sets' registers and sizes rules
   out most pairs; the others are compared on their full sets. Groups too large
   for one task are compared block by block, so that none is cut short.
4. Confirmed links are joined to components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import connected_components, staged
from ..sources.tables import read_table
from .bit_filters import likely_rows
from .line_dedup import same_row
from .perfect_hash import mix
from .shingles import shingle_set

BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
BLOCK_SETS = 2000
# A pair is ruled out if its registers are e**13 times likelier at this much less similarity.
LESS_SIMILAR, RULED_OUT = 0.15, -13.0
DEFAULT_PERCENT = 80
_FACTORS = mix(np.arange(REGISTERS), 21) | np.uint64(1)
_SHIFTS = mix(np.arange(REGISTERS), 22)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set; those of a union are the larger ones of its parts."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        values = shingles[None, i:i + 512] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(smallest, values.min(axis=1), out=smallest)
    exponential = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + TOP // 4, 0, TOP).astype("<u2")


def _step_chance(x: np.ndarray) -> np.ndarray:
    return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1.0)


def log_likelihood(similarity: float, size: int, sizes: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Of one set's registers lying ``above`` and ``below`` those of others so many times."""
    u, v = size / (size + sizes), sizes / (size + sizes)
    up, down = _step_chance(u - v * similarity), _step_chance(v - u * similarity)
    same = np.clip(1 - up - down, 1e-9, 1.0)
    return above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(same)


def linked_sets(sets: list[np.ndarray], percent: int, split: int = 0) -> np.ndarray:
    """For each set the first one that it reaches over links of at least ``percent`` similarity.

    With ``split``, only the sets before it are compared with those from it on.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    registers = np.stack([sketch(s) for s in sets])
    target = percent / 100
    for x in range(split or len(sets)):
        others = np.arange(max(split, x + 1), len(sets))
        near = 100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])
        others = others[near & (root[others] != root[x])]
        if not len(others):
            continue
        above = (registers[x] > registers[others]).sum(axis=1)
        below = (registers[x] < registers[others]).sum(axis=1)
        ratio = (log_likelihood(target, sizes[x], sizes[others], above, below)
                 - log_likelihood(target - LESS_SIMILAR, sizes[x], sizes[others], above, below))
        others = others[ratio > RULED_OUT]
        if not len(others):
            continue
        theirs = np.concatenate([sets[y] for y in others])
        at = np.searchsorted(sets[x], theirs).clip(max=sizes[x] - 1)
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat((sets[x][at] == theirs).astype(np.int64), starts)
        for y in others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]:
            old, new = sorted((root[x], root[y]), reverse=True)
            root[root == old] = new
    return root


def _sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document and text: the digest of its shingle set (null if empty), its size and its band keys."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                digests, sizes, keys = [], [], []
                for text in part["text"]:
                    shingles = shingle_set(text.as_py())
                    sizes.append(len(shingles))
                    if not len(shingles):
                        digests.append(None)
                        keys.append(None)
                        continue
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands = sketch(shingles).reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for i in range(BAND_REGISTERS):
                        key = mix(key ^ bands[:, i], i)
                    keys.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_hash", "set", "n_shingles", "bands"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, set binary, n_shingles long, bands array<long>")


def _confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (set, linked) inside groups of ``members`` (component, set, text)."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    blocks = (members.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                      "block", "set", "text"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "set"], ignore_index=True)
        split = int((group["block"] == group["first"]).sum()) if group["first"][0] != group["second"][0] else 0
        if split == len(group) or (group["first"][0] != group["second"][0] and not split):
            return pd.DataFrame({"set": [], "linked": []})
        root = linked_sets([shingle_set(text) for text in group["text"]], percent, split)
        far = root != np.arange(len(root))
        return pd.DataFrame({"set": group["set"][far].array, "linked": group["set"].array[root[far]]})

    return blocks.groupBy("component", "first", "second").applyInPandas(link, "set binary, linked binary")


def _judge(docs: DataFrame, percent: int) -> DataFrame:
    """What ``near_duplicates`` returns, with each row's ``text_hash`` and its component's ``first`` row (null without words)."""
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary").alias("text"))
    rows = staged(_sketch_documents(docs), "sketches")
    sets = rows.where("set is not null").groupBy("set").agg(F.first("bands").alias("bands"))
    keys = sets.select("set", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("set").alias("least"), F.max("set").alias("most")).where("least < most")
    pairs = keys.join(shared, "band").where(F.col("set") != F.col("least")).select("set", "least").distinct()
    groups = connected_components(pairs).withColumnRenamed("node", "set")

    # One text for each set in a group. Ids may repeat, so the text's hash goes with them.
    chosen = staged(rows.join(groups, "set").groupBy("set", "component")
                    .agg(F.min(F.struct("text_hash", "doc_id")).alias("row")).select("set", "component", "row.*"), "chosen")
    members = (likely_rows(docs, "text_hash", chosen).alias("d").join(chosen.alias("c"), (F.col("d.text_hash") == F.col("c.text_hash"))
                                    & F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
               .select("component", "set", "text"))
    components = connected_components(_confirmed_links(members, percent))

    joined = rows.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    first = joined.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first"))
    return (joined.join(first, "component", "left")
            .select("doc_id", "text_hash", "first", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id"))
                    .otherwise(F.col("first_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(docs: DataFrame, percent: int = DEFAULT_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id long, text): its near-duplicate component.

    Two documents are linked if their shingle sets' intersection is at least
    ``percent`` of their union. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (whether that is the document itself). Documents without words are linked
    with nothing. Repeated rows share a component, and each is returned; a null
    doc_id counts as larger than all others, and such a row is kept only if its
    whole component has no id. Other columns are left out.
    """
    return _judge(docs, percent).drop("text_hash", "first")


def distinct_documents(docs: DataFrame, percent: int = DEFAULT_PERCENT) -> DataFrame:
    """One row of ``docs`` for each component of ``near_duplicates``, with all its columns.

    It is the one with the smallest doc_id (nulls come last), whether ids repeat or
    not. Documents without words all stay.
    """
    is_first = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))) & (F.col("text_hash") == F.col("first.text_hash"))
    # Texts of which not every row stays; those stored once and kept need no join.
    copies = staged(_judge(docs, percent).where("first is not null").groupBy("doc_id", "text_hash")
                    .agg(F.first(is_first).alias("stays"), F.count("*").alias("n")).where("not stays or n > 1"), "copies")
    # The original row travels as a struct, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"), F.col("doc_id").cast("long").alias("doc_id"))
    alone = rows.alias("d").join(copies.alias("c"), same_row("d", "c"), "left_anti").select("row.*")
    stored_twice = copies.where("stays")
    one = (likely_rows(rows, "text_hash", stored_twice).alias("d").join(stored_twice.alias("c"), same_row("d", "c"), "left_semi")
           .groupBy("doc_id", "text_hash").agg(F.first("row").alias("row")).select("row.*"))
    return alone.union(one)


def document_near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all stored documents at 85 percent similarity."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
