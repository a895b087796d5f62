"""Redelivered and corrected trades, tracked over the page stream.

Versions of a trade's conflict key are the stored row first, if any, then
every accepted feed record with that key in (page_seq, pos) order. The
stream keeps, per key, the number of record versions and the first and
last (size, price) in Spark's state store; ordering by (page_seq, pos)
rather than by arrival makes the result independent of how pages are split
into micro-batches, and the checkpoint carries the state across restarts.

A micro-batch writes only the keys that it changed, to a partition of its own
that a re-run replaces. Readers take each key's newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.normalize import accepted, normalize_records
from ..schemas import TRADES
from ..session import apply_plan_conf, run_dir
from ..sources.feed import page_records
from ..sources.tables import read_trades
from .ingest import read_page_stream

KEY = list(TRADES.key)
VERSIONS = "trade_record_versions"


def record_versions(pages: DataFrame) -> DataFrame:
    """Per trade key with all parts present: record versions and the first
    and last (size, price) by (page_seq, pos). Works on a stream or a table."""
    recs = accepted(normalize_records(page_records(pages.where(F.col("entity") == "trades")),
                                      TRADES), TRADES)
    order = F.struct("page_seq", "pos")
    value = F.struct("size", "price")
    return (recs.groupBy(*KEY)
            .agg(F.count("*").alias("records"),
                 F.min_by(value, order).alias("first_record"),
                 F.max_by(value, order).alias("last_record")))


def corrections(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Keys with at least two versions, counting the stored row first.

    Of stored rows that share a key, the one ingested first counts; ties go by size and price.
    """
    s = (stored.where(F.col("proxy_wallet").isNotNull() & F.col("condition_id").isNotNull()
                      & F.col("transaction_hash").isNotNull())
         .groupBy(*KEY).agg(F.count("*").alias("stored_rows"),
                            F.min_by(F.struct("size", "price"), F.struct("created_at", "size", "price")).alias("stored")))
    j = versions.join(s, KEY, "left")
    has_stored = F.col("stored_rows").isNotNull()
    first = F.when(has_stored, F.col("stored")).otherwise(F.col("first_record"))
    out = j.select(*KEY, (F.col("records") + F.when(has_stored, 1).otherwise(0)).alias("versions"),
                   first.alias("_first"), F.col("last_record").alias("_last"))
    changed = ~(F.col("_first.size").eqNullSafe(F.col("_last.size"))
                & F.col("_first.price").eqNullSafe(F.col("_last.price")))
    return out.where(F.col("versions") >= 2).select(
        *KEY, F.col("versions").cast("long"),
        F.col("_first.size").alias("first_size"), F.col("_first.price").alias("first_price"),
        F.col("_last.size").alias("final_size"), F.col("_last.price").alias("final_price"),
        changed.alias("changed"))


def start_record_versions(folder: str, pages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``folder`` supplied with each key's current versions."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{VERSIONS}/epoch={epoch_id}")

    writer = (record_versions(pages).writeStream.outputMode("update")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's versions as of the last micro-batch that changed them."""
    changes = spark.read.parquet(f"{folder}/{VERSIONS}")
    values = ["records", "first_record", "last_record"]
    return changes.groupBy(*KEY).agg(F.max_by(F.struct(*values), "epoch").alias("_v")).select(*KEY, *[f"_v.{c}" for c in values])


def stream_replay_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    apply_plan_conf(spark)
    target = run_dir(spark, "replay")
    start_record_versions(target, read_page_stream(spark, folder), f"{target}/_checkpoint").awaitTermination()
    return corrections(read_trades(spark, folder), current_versions(spark, target))
