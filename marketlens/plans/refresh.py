"""Refresh: merge the trade and market feeds into the store, then
recompute both whale reports on the merged tables and write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import ENTITIES
from ..sources.tables import read_feed_pages
from . import whales
from .ingest import ingest_pages, seeded_store

REPORT_COLUMNS = ["report", "proxy_wallet", "market_slug", "side", "value", "measure"]


def refresh_whale_reports(store, pages: DataFrame) -> DataFrame:
    """Merge trade and market pages, write both reports to the store and
    return their rows in one shape: report, proxy_wallet, market_slug,
    side, value (trade value or position volume), measure (threshold or
    share percent)."""
    entities = [ENTITIES["trades"], ENTITIES["markets"]]
    ingest_pages(store, pages.where(F.col("entity").isin("trades", "markets")), entities)
    trades, markets = store.read("trades"), store.read("markets")
    run = store.new_run()
    store.write(run, "whale_trades", whales.whale_trades(trades, markets))
    store.write(run, "whale_positions", whales.whale_positions(trades, markets))
    store.commit(run)
    wt, wp = store.read("whale_trades"), store.read("whale_positions")
    value = "decimal(38,12)"
    return (wt.select(F.lit("trades").alias("report"), "proxy_wallet", "market_slug", "side",
                      F.col("trade_value").cast(value).alias("value"),
                      F.col("market_whale_threshold").alias("measure"))
            .unionByName(wp.select(F.lit("positions").alias("report"), "proxy_wallet",
                                   "market_slug", "side",
                                   F.col("user_position_volume").cast(value).alias("value"),
                                   F.col("position_market_share_percent").alias("measure"))))


def refresh_whale_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, ["trades", "markets"])
    return refresh_whale_reports(store, read_feed_pages(spark, folder))
