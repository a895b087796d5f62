"""Nearest neighbours through windows on several Hilbert curves.

1. Equal vectors are kept once, with the few smallest ids that a result can show.
2. Vectors and queries are sorted along each curve. Near vectors mostly stand
   near each other on at least one of them.
3. How far apart, depends on the data: a sample of vectors is compared with all
   others, and the window is set so wide that it would have held most of the
   sample's true neighbours. On vectors without any structure that is a large
   part of the curve.
4. Each curve is cut into blocks. A query goes to the blocks that its window
   touches, each ranks what it holds by exact distance, and the best of all
   blocks and curves are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..operators.components import staged
from ..operators.ranking import global_positions
from ..sources.tables import read_table
from .space_curves import Curves

NEIGHBOURS, CURVES = 10, 4
BLOCK_ROWS = 4096
MOST_BLOCK_TASKS = 10_000
SAMPLE_VECTORS, SAMPLE_QUERIES = 5000, 200
#: The share of the sample's true neighbours that the windows must hold.
SAMPLE_RECALL = 0.95


def _usable(rows: DataFrame) -> DataFrame:
    """(id, vector) without vectors that have no direction, and ``key``, which equal vectors share."""
    rows = rows.select(F.col("id").cast("long"), F.transform("vector", lambda x: x.cast("double") + 0.0).alias("vector"))  # no -0.0
    number = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("id").isNotNull() & number & F.exists("vector", lambda x: x != 0))
            .withColumn("key", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))


def _ranked(rows: DataFrame, group: str, order: list[str], most: int) -> DataFrame:
    """The first ``most`` distinct rows of each group. Spark applies the limit before its shuffle as well."""
    rank = F.dense_rank().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_rank")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes, values = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), width))
    found[np.arange(width) < sizes[:, None]] = values
    return found


def nearest_rows(query: np.ndarray, rows: np.ndarray, estimates: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest of some distinct rows and their distances, ties by place.

    ``estimates`` are squared distances up to rounding; they only spare most rows an exact comparison.
    """
    found = np.arange(len(rows))
    if len(rows) > most:
        rounding = 1e-11 * (query @ query + (rows * rows).sum(axis=1).max())
        found = np.flatnonzero(estimates <= np.partition(estimates, most - 1)[most - 1] + rounding)
    distances = np.sqrt(((rows[found] - query) ** 2).sum(axis=1))
    order = np.argsort(distances, kind="stable")
    return found[order], distances[order]


def _squared_distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (queries * queries).sum(axis=1)[:, None] + (rows * rows).sum(axis=1) - 2 * queries @ rows.T


def _sample_neighbours(distinct: DataFrame, sample: np.ndarray, ids: np.ndarray, width: int, k: int) -> DataFrame:
    """The true neighbours of a few vectors among all: ``query`` and ``near``, both by first id."""

    def compare(batches):
        best = [[] for _ in sample]
        for batch in batches:
            rows, row_ids = _matrix(batch["vector"], width), batch["first"].to_numpy()
            for i, estimates in enumerate(_squared_distances(sample, rows)):
                near, distances = nearest_rows(sample[i], rows, estimates, k + 1)
                merged = best[i] + [(d, n) for d, n in zip(distances.tolist(), row_ids[near].tolist()) if n != ids[i]]
                best[i] = sorted(merged)[:k]
        found = [(int(ids[i]), d, n) for i, rows in enumerate(best) for d, n in rows]
        query, distance, near = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(distance, pa.float64()), pa.array(near, pa.int64())],
                                         ["query", "distance", "near"])

    found = distinct.select("first", "vector").mapInArrow(compare, "query long, distance double, near long")
    return _ranked(found, "query", ["distance", "near"], k).select("query", "near")


def _window_rows(placed: DataFrame, neighbours: DataFrame) -> int:
    """How many places a window must reach to either side to hold enough of the true ``neighbours``."""
    places = placed.where("not query").select("curve", "place", "first")
    neighbours = staged(neighbours, "true-neighbours")  # bounded by the sample
    wanted = neighbours.select(F.col("query").alias("first")).union(neighbours.select("near")).distinct()
    places = staged(places.join(F.broadcast(wanted), "first"), "sample-places")
    gaps = (neighbours.join(places.toDF("query", "curve", "query_place"), "query")
            .join(places.toDF("near", "curve", "near_place"), ["near", "curve"])
            .groupBy("query", "near").agg(F.min(F.abs(F.col("query_place") - F.col("near_place"))).alias("gap")))
    return int(gaps.agg(F.percentile("gap", F.lit(SAMPLE_RECALL))).first()[0] or 0)


def _search(placed: DataFrame, curve_rows: int, window: int, width: int, k: int) -> DataFrame:
    """What each block has for each query whose window touches it: ``key``, ``distance`` and ``id``."""
    curve_blocks = (curve_rows - 1) // BLOCK_ROWS + 1
    n_blocks = curve_blocks * placed.agg(F.max("curve") + 1).first()[0]

    def block(place: Column) -> Column:
        return F.col("curve") * curve_blocks + F.floor(place / BLOCK_ROWS)

    reach = F.sequence(block(F.greatest(F.col("place") - window, F.lit(0))),
                       block(F.least(F.col("place") + window, F.lit(curve_rows - 1))))
    columns = ["block", "query", "key", "ids", "vector"]
    both = (placed.where("not query").withColumn("block", block(F.col("place"))).select(*columns)
            .union(placed.where("query").withColumn("block", F.explode(reach)).select(*columns)))

    def search(batches):
        block, parts, rows, ids = None, [], None, []
        for batch in batches:
            blocks, queries = batch["block"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False)
            # A block's rows come before the queries to it.
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(queries.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                if blocks[start] != block:
                    block, parts, rows = blocks[start], [], None
                if not queries[start]:
                    parts.append(part)
                    continue
                if rows is None:
                    rows = np.concatenate([np.zeros((0, width)), *(_matrix(p["vector"], width) for p in parts)])
                    ids = [found for p in parts for found in p["ids"].to_pylist()]
                if not len(rows):
                    continue
                asked, keys, row, distance, near = _matrix(part["vector"], width), part["key"], [], [], []
                for i, estimates in enumerate(_squared_distances(asked, rows)):
                    found = [(d, n) for at, d in zip(*nearest_rows(asked[i], rows, estimates, k + 1)) for n in ids[at]]
                    for d, n in sorted(found)[:k + 1]:
                        row.append(i)
                        distance.append(d)
                        near.append(n)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(row, pa.int64())), pa.array(distance, pa.float64()),
                                                  pa.array(near, pa.int64())], ["key", "distance", "id"])

    return (both.repartition(min(n_blocks, MOST_BLOCK_TASKS), "block").sortWithinPartitions("block", "query")
            .mapInArrow(search, "key struct<a:bigint,b:bigint>, distance double, id long"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, curves: int = CURVES) -> DataFrame:
    """The ``k`` nearest found of all other ``vectors`` (id, vector) for each of those that ``is_query`` holds for.

    Returns ``query_id``, ``rank`` from 1, ``id`` and the Euclidean ``distance``;
    of equally near vectors the smaller id comes first. Fewer rows if there are
    fewer others.

    Rows without an id take no part, nor do vectors that are null, empty or zero
    or have a null or non-finite component. Shorter vectors count as ending in
    zeros. Repeated rows count once; rows of one id with several vectors are
    candidates each, but not for queries of that id.
    """
    rows = staged(_usable(vectors).withColumn("query", F.coalesce(is_query, F.lit(False))), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("distance"))
    # k ids and the query's own
    distinct = staged(_ranked(rows, "key", ["id"], k + 1).groupBy("key").agg(
        F.any_value("vector").alias("vector"), F.sort_array(F.collect_set("id")).alias("ids")).withColumn("first", F.get("ids", F.lit(0))), "distinct-vectors")

    sample = distinct.orderBy(F.xxhash64("key"), "first").select("first", "vector").limit(SAMPLE_VECTORS).toArrow()
    some = _matrix(sample["vector"], width)
    space = Curves(some, curves)
    neighbours = _sample_neighbours(distinct, some[:SAMPLE_QUERIES], sample["first"].to_numpy()[:SAMPLE_QUERIES], width, k)

    def place(batches):
        for batch in batches:
            for curve, keys in enumerate(space.places(_matrix(batch["vector"], width))):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), curve, np.int32)), pa.array(keys), *batch.columns],
                                                 ["curve", "along", *batch.schema.names])

    asked = rows.where("query").groupBy("key").agg(F.any_value("vector").alias("vector"))
    both = (distinct.select(F.lit(False).alias("query"), "key", "vector", "ids", "first")
            .union(asked.select(F.lit(True), "key", "vector", F.array().cast("array<bigint>"), F.lit(None).cast("long"))))
    placed = both.mapInArrow(place, "curve int, along long, query boolean, key struct<a:bigint,b:bigint>, "
                                    "vector array<double>, ids array<bigint>, first long")
    curve_rows = both.count()
    placed = (global_positions(placed, [F.col("curve"), F.col("along"), F.col("key")], "place")
              .withColumn("place", F.col("place") - F.col("curve") * curve_rows))
    found = _search(placed, curve_rows, max(BLOCK_ROWS, _window_rows(placed, neighbours)), width, k)

    # Several curves may find the same neighbour.
    best = _ranked(found, "key", ["distance", "id"], k + 1).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("distance", "id"))).alias("near"))
    asking = rows.where("query").select("key", F.col("id").alias("query_id")).distinct()
    others = F.filter("near", lambda n: n["id"] != F.col("query_id"))
    return (asking.join(best, "key").select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "n.id", "n.distance"))


def embedding_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest stored embeddings of every hundredth one."""
    stored = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(stored, F.col("id") % 100 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
