"""Backfill from CSV exports: load them as typed rows and merge them into
the stored tables with the same keyed merge as feed ingest.

Export rows take the place of feed records: versions are ordered by
``(export_id, line)`` after the stored row, and ``exported_at`` stands in
for a page's fetch time. Pages fetched before an export that are applied again
later therefore leave its corrections alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.fold import in_key_ranges, key_versions, keyed_merge, merge_versions, with_places
from ..schemas import MARKETS, TRADES, Entity
from ..session import apply_plan_conf, run_dir
from ..sources.csv_exports import ExportLoad, load_market_exports, load_trade_exports
from ..sources.tables import read_csv_exports
from .ingest import seeded_store
from .store import TableStore, date_part

EXPORT_REJECTS = "export_rejects"


def as_versions(rows: DataFrame, entity: Entity) -> DataFrame:
    """Export rows in the shape the keyed merge takes."""
    return rows.select(F.col("export_id").alias("page_seq"), F.col("line").cast("int").alias("pos"),
                       F.col("exported_at").alias("fetched_at"), *entity.columns)


def _all_keys(entity: Entity):
    cond = F.lit(True)
    for c in entity.key:
        cond = cond & F.col(c).isNotNull()
    return cond


def merge_trade_exports(stored: DataFrame, load: ExportLoad) -> DataFrame:
    """Stored trades merged with export rows; export rows with a null key
    part never conflict and are added as they are."""
    rows = as_versions(load.rows, TRADES)
    unkeyed = rows.where(~_all_keys(TRADES)).select(*TRADES.columns)
    return keyed_merge(stored, rows.where(_all_keys(TRADES)), TRADES).unionByName(unkeyed)


def market_export_rejects(load: ExportLoad) -> DataFrame:
    """What can't be read, and markets without an id or creation time, which can't be keyed, with their raw text."""
    missing = load.rows.where(~_all_keys(MARKETS)).select(
        "export_id", "line", F.lit("missing_key").alias("reason"), "record")
    return load.rejects.unionByName(missing)


def merge_exports_into(store: TableStore, entity: Entity, load: ExportLoad, rejects: DataFrame) -> None:
    """Merge export rows into the store's table and keep its rejects. Only the dates of their keys are read and written."""
    run = store.new_run()
    rows = store.stage(run, "export_rows", as_versions(load.rows, entity))
    versions = store.stage(run, "export_versions", key_versions(rows.where(_all_keys(entity)), entity))
    dates = [row.part for row in rows.select(date_part(entity.name).alias("part")).distinct().collect()]
    merged = merge_versions(store.read(entity.name, dates, places=True), versions, entity)
    if entity is TRADES:
        unkeyed = rows.where(~_all_keys(entity)).select(*entity.columns)
        merged = merged.unionByName(with_places(in_key_ranges(unkeyed, entity)))
    store.write(run, entity.name, merged)
    store.write(run, EXPORT_REJECTS, rejects)
    store.commit(run)


# ---------------------------------------------------------------- jobs over a folder

def _keep_rejects(load: ExportLoad, label: str) -> ExportLoad:
    """Write what can't be read to a folder of its own under the shared folder."""
    load.rejects.write.parquet(run_dir(load.rejects.sparkSession, label))
    return load


def load_trade_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    load = _keep_rejects(load_trade_exports(read_csv_exports(spark, folder)), "trade-export-rejects")
    return load.rows.select("export_id", "line", *TRADES.columns)


def load_market_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    load = _keep_rejects(load_market_exports(read_csv_exports(spark, folder)), "market-export-rejects")
    return load.rows.select("export_id", "line", *MARKETS.columns)


def merge_trade_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    apply_plan_conf(spark)
    store, load = seeded_store(spark, folder, ["trades"]), load_trade_exports(read_csv_exports(spark, folder))
    merge_exports_into(store, TRADES, load, load.rejects)
    return store.read("trades")


def merge_market_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    apply_plan_conf(spark)
    store, load = seeded_store(spark, folder, ["markets"]), load_market_exports(read_csv_exports(spark, folder))
    merge_exports_into(store, MARKETS, load, market_export_rejects(load))
    return store.read("markets")
