"""Finding benchmark items inside documents, however long the documents are.

A MinHash sketch of a whole document says little about a short passage in it.
The sketches are therefore taken of the items: an item's smallest shingle hashes,
as many as its size class needs so that a document which holds the item to the
required part holds at least one of them. Documents are searched for these few
hashes; where one occurs, containment is counted over all of the item's shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import staged
from ..sources.tables import read_table
from .bit_filters import bit_array, in_bit_array
from .shingles import SHINGLE_WORDS, shingle_set, text_words

LEAST_CONTAINED = 0.8


def sketch_size(n_shingles: int, least: float) -> int:
    """Smallest hashes to keep for an item, by the largest size in its class.

    A document with at least the part ``least`` of an item's shingles lacks fewer
    than this many, so it cannot lack the whole sketch.
    """
    largest = 1 << (n_shingles - 1).bit_length()
    return math.floor((1 - least) * largest + 1e-9) + 1


def _item_shingles(items: DataFrame, least: float) -> DataFrame:
    def run(batches):
        for batch in batches:
            for item, item_hash, text in zip(batch["item_id"], batch["item_hash"], batch["text"]):
                if len(text_words(text.as_py())) < SHINGLE_WORDS:
                    continue
                hashes = shingle_set(text.as_py())
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(item, n), pa.repeat(item_hash, n), pa.array(hashes.view(np.int64)),
                     pa.repeat(pa.scalar(n, pa.int64()), n), pa.array(np.arange(n) < sketch_size(n, least))],
                    ["item_id", "item_hash", "shingle", "n_shingles", "sketched"])

    return items.select(F.col("item_id").cast("long"), F.xxhash64("text").alias("item_hash"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "item_id long, item_hash long, shingle long, n_shingles long, sketched boolean")


def _leaks(docs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """What ``find_leaks`` returns, with the hashes of both texts, since ids may be null or repeat."""
    spark = docs.sparkSession
    shingles = staged(_item_shingles(items, least), "item-shingles")
    filters = spark.sparkContext.broadcast((
        bit_array(shingles.where("sketched"), "shingle"), bit_array(shingles, "shingle")))

    def search(batches):
        sketched, known = filters.value
        for batch in batches:
            rows, found = [], [np.zeros(0, np.uint64)]
            for row, text in enumerate(batch["text"]):
                hashes = shingle_set(text.as_py())
                if in_bit_array(sketched, hashes).any():
                    found.append(hashes[in_bit_array(known, hashes)])
                    rows.append(np.full(len(found[-1]), row))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row := pa.array(np.concatenate(rows))), batch["text_hash"].take(row),
                     pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "text_hash", "shingle"])

    found = (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
             .mapInArrow(search, "doc_id long, text_hash long, shingle long"))
    pair = ["doc_id", "text_hash", "item_id", "item_hash"]
    matches = (found.join(shingles, "shingle").groupBy(*pair, "shingle")
               .agg(F.max("n_shingles").alias("n_shingles"), F.max("sketched").alias("sketched")))
    return (matches.groupBy(*pair)
            .agg(F.count("*").alias("shared"), F.max("n_shingles").alias("n_shingles"), F.max("sketched").alias("sketched"))
            .where("sketched").withColumn("containment", F.col("shared") / F.col("n_shingles"))
            .where(F.col("containment") >= least).drop("sketched"))


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """Pairs of ``docs`` (doc_id long, text) and ``items`` (item_id long, text) they contain.

    An item is contained if at least the part ``least`` of its distinct five-word
    shingles occurs in the document. Returns ``doc_id``, ``item_id``, ``shared``,
    ``n_shingles`` (the item's) and ``containment``. Items of fewer than five
    words have no shingles and are found nowhere. Rows with equal ids, nulls
    included, and equal texts count as one document or one item; different texts
    under one id each have their own pairs. Other columns are left out.
    """
    return _leaks(docs, items, least).drop("text_hash", "item_hash")


def remove_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``, with all their columns."""
    leaked = _leaks(docs, items, least).select(F.col("doc_id").alias("_leaked_id"), F.col("text_hash").alias("_leaked_hash")).distinct()
    return docs.join(leaked, (F.xxhash64(docs["text"]) == leaked["_leaked_hash"])
                     & docs["doc_id"].eqNullSafe(leaked["_leaked_id"]), "left_anti")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that contain stored benchmark items."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
