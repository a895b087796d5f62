"""Global row positions without a single-task sort.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead, rows are range-partitioned on the order and sorted within
each partition; a row's global position is the number of rows in earlier
partitions plus its index in its own. Per-partition counts are one row per
partition, so the offset table is tiny and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import reliable_checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order: list[Column], out_col: str = "position") -> DataFrame:
    """``df`` with ``out_col``: the row's 0-based position in ``order``
    (ties in arbitrary but fixed order)."""
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_gid", F.monotonically_increasing_id()))
    # Pin the layout: counts and positions must come from the same rows.
    ordered = reliable_checkpoint(ordered)
    pid = F.shiftright("_gid", _POS_BITS)
    sizes = ordered.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_c"),
                                                   F.min("_gid").alias("_first"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", "_first", (F.sum("_c").over(running) - F.col("_c")).alias("_off"))
    # One row per partition: its size is bounded by the partition count.
    return (ordered.withColumn("_pid", pid)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_off") + F.col("_gid") - F.col("_first"))
            .drop("_pid", "_gid", "_first", "_off"))


def competition_rank(df: DataFrame, value_col: str, out_col: str = "rank") -> DataFrame:
    """``RANK() OVER (ORDER BY value DESC)`` computed without one task:
    1 + the number of rows with a strictly greater value, so ties share a
    rank and the next rank skips.

    Only distinct values are sorted, each with its count, so a value that many
    rows have weighs no more than any other.
    """
    counts = df.groupBy(value_col).agg(F.count("*").alias("_c"))
    ordered = reliable_checkpoint(counts.repartitionByRange(F.col(value_col).desc())
                                  .withColumn("_pid", F.spark_partition_id()))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count.
    offsets = (ordered.groupBy("_pid").agg(F.sum("_c").alias("_all"))
               .select("_pid", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_off")))
    greater = Window.partitionBy("_pid").orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ordered.join(F.broadcast(offsets), "_pid").select(
        F.col(value_col).alias("_value"),
        (F.col("_off") + F.coalesce(F.sum("_c").over(greater), F.lit(0)) + 1).alias(out_col))
    return df.join(ranks, F.col(value_col).eqNullSafe(F.col("_value"))).drop("_value")
