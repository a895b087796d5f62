"""Reading stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CSV_EXPORTS_SCHEMA, ENTITIES, FEED_PAGES_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table ``<folder>/<name>.parquet`` (a file or a folder).

    Stored entity tables are projected onto their declared column order so
    downstream unions by name line up.
    """
    df = spark.read.parquet(table_path(folder, name))
    entity = ENTITIES.get(name)
    if entity is not None:
        df = df.select(*entity.columns)
    return df


def read_trades(spark, folder):
    return read_table(spark, folder, "trades")


def read_markets(spark, folder):
    return read_table(spark, folder, "markets")


def read_market_events(spark, folder):
    return read_table(spark, folder, "market_events")


def read_tags(spark, folder):
    return read_table(spark, folder, "tags")


def read_feed_pages(spark, folder):
    return read_table(spark, folder, "feed_pages").select(*FEED_PAGES_SCHEMA.fieldNames())


def read_csv_exports(spark, folder):
    return read_table(spark, folder, "csv_exports").select(*CSV_EXPORTS_SCHEMA.fieldNames())


def read_stored(spark, folder) -> dict[str, DataFrame]:
    """All four stored entity tables, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in ENTITIES}
