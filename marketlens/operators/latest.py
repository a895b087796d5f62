"""Newest row per group, computed as a mergeable aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def desc_nulls_first_key(*cols: str) -> Column:
    """An ordering struct whose maximum is the first row of
    ``ORDER BY c1 DESC NULLS FIRST, c2 DESC NULLS FIRST, ...``."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_is_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def latest_per_group(df: DataFrame, group_cols: list[str], order_cols: list[str],
                     value_cols: list[str], count_col: str | None = None) -> DataFrame:
    """One row per group with ``value_cols`` taken from the group's newest row.

    Newest = greatest ``order_cols`` (nulls counted as greatest). ``max_by``
    combines partial results map-side, so a hot group is reduced before the
    shuffle instead of being sorted in one task.
    """
    aggs = [F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                     desc_nulls_first_key(*order_cols)).alias("_latest")]
    if count_col:
        aggs.append(F.count("*").alias(count_col))
    out = df.groupBy(*group_cols).agg(*aggs)
    return out.select(*group_cols, *[F.col(f"_latest.{c}").alias(c) for c in value_cols],
                      *([count_col] if count_col else []))
