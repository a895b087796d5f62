"""Polling feeds without end.

A feed is asked for one page after the other. A page with fewer records than
asked for means that the feed is caught up: it ends a run, and the next page
starts another. Pages that can't be read yield nothing and end nothing.

Each micro-batch writes the records of its pages to a partition of its own, which
a re-run after a stop replaces, so every record is delivered once. Which run a
page belongs to follows from the pages before it and is worked out when records
are read, so neither the split into batches nor their order matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import ENTITY_BY_FEED, PAGE_SIZE
from ..session import apply_plan_conf, run_dir
from ..sources.feed import parsed_pages
from .ingest import read_page_stream, start_batches

PAGES_SCHEMA = "page_seq long, entity string, ends_run boolean, records array<string>"
#: Pages whose runs are counted in one piece.
BLOCK_PAGES = 10_000


def start_polling(folder: str, pages: DataFrame, checkpoint: str, available_now: bool = True,
                  processing_time: str = "10 seconds") -> StreamingQuery:
    """Deliver the records of all ``pages`` that arrive to ``folder``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_plan_conf(batch.sparkSession)
        found = parsed_pages(batch.where(F.col("entity").isin(*ENTITY_BY_FEED)))
        n = F.coalesce(F.size("elements"), F.lit(0))
        (found.select("page_seq", "entity", (F.col("parsed") & (n < PAGE_SIZE)).alias("ends_run"),
                      F.transform("elements", lambda record: F.to_json(record)).alias("records"))
         .write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}"))

    return start_batches(pages, handle, checkpoint, available_now, processing_time)


def with_runs(pages: DataFrame) -> DataFrame:
    """``pages`` with ``run``: one more than their feed's earlier pages that ended a run."""
    pages = pages.withColumn("block", F.floor(F.col("page_seq") / BLOCK_PAGES))
    ended, earlier = F.count_if("ends_run"), (Window.unboundedPreceding, -1)
    # One row for each block, not for each page.
    blocks = pages.groupBy("entity", "block").agg(ended.alias("ended")).select("entity", "block", F.coalesce(
        F.sum("ended").over(Window.partitionBy("entity").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("entity", "block").orderBy("page_seq").rowsBetween(*earlier)
    return pages.withColumn("here", ended.over(in_block)).join(blocks, ["entity", "block"]).withColumn(
        "run", 1 + F.col("before") + F.col("here"))


def polled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Everything delivered so far: entity, run, page_seq, pos and record."""
    pages = with_runs(spark.read.schema(PAGES_SCHEMA).parquet(folder))
    return pages.select("entity", "run", "page_seq", F.posexplode("records").alias("pos", "record"))


def poll_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the stored pages as a feed would send them, one after the other."""
    target = run_dir(spark, "polled")
    start_polling(f"{target}/pages", read_page_stream(spark, folder), f"{target}/checkpoint").awaitTermination()
    return polled_records(spark, f"{target}/pages")
