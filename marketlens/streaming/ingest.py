"""Continuous ingest of feed pages with Structured Streaming.

Pages are read as a file stream; every micro-batch is merged into the
store with the same staged keyed merge as batch ingest. The merge is
idempotent (replaying a page changes nothing), so a micro-batch re-run
after a failure has no double effect, and the checkpoint makes a restart
resume after the last committed batch. A record is never dropped for
lateness: the store itself is the state.

Each micro-batch writes the dates it touched and a partition of its own rejects,
which a re-run replaces.

Per-feed counts are running totals committed together with the id of the last
micro-batch folded into them, so a re-run batch is skipped instead of counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.ingest import FeedBatch, ingest_pages, seeded_store
from ..plans.store import TableStore
from ..schemas import ENTITIES, FEED_PAGES_SCHEMA, Entity
from ..session import apply_plan_conf, run_dir
from ..sources.tables import table_path

COUNT_TOTALS = "stream_ingest_counts"
DIMENSIONS = ("markets", "market_events", "tags")
_COUNT_COLS = ("pages", "bad_pages", "records", "accepted", "rejected")


def read_stream(spark: SparkSession, folder: str, name: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<name>.parquet``, a file or a folder of
    files (new files are picked up as they land)."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character glob matches the path whether it is a file or a folder.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def read_page_stream(spark, folder, max_files_per_trigger=None) -> DataFrame:
    return read_stream(spark, folder, "feed_pages", FEED_PAGES_SCHEMA, max_files_per_trigger)


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
                  processing_time: str = "10 seconds") -> StreamingQuery:
    """Hand each micro-batch to ``handler``: all that has landed, or on and on."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def start_ingest(store: TableStore, pages: DataFrame, entities: list[Entity], checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of pages of the given entities into the store."""
    feeds = [e.feed for e in entities]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_plan_conf(batch.sparkSession)
        ingest_pages(store, batch.where(F.col("entity").isin(*feeds)), entities, f"{'-'.join(feeds)}-{epoch_id}")
        store.tidy()

    return start_batches(pages, handle, checkpoint, available_now)


def start_ingest_counts(store: TableStore, pages: DataFrame, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-feed running totals of pages, bad pages, records, accepted
    and rejected records in the store."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_plan_conf(batch.sparkSession)
        done = store.note(COUNT_TOTALS)
        if done is not None and epoch_id <= done:
            return  # already folded into the totals
        counts = batch_counts(batch)
        if done is not None:
            counts = (store.read(COUNT_TOTALS).unionByName(counts)
                      .groupBy("entity").agg(*[F.sum(c).cast("long").alias(c) for c in _COUNT_COLS]))
        run = store.new_run()
        store.write(run, COUNT_TOTALS, counts)
        store.commit(run, {COUNT_TOTALS: epoch_id})
        store.tidy()

    return start_batches(pages, handle, checkpoint, available_now)


def batch_counts(pages: DataFrame) -> DataFrame:
    """Per feed: pages, bad pages, records, accepted and rejected records."""
    batch = FeedBatch(pages)
    per_page = batch.page_info().select("entity", (~F.col("parsed")).alias("bad"))
    page_counts = per_page.groupBy("entity").agg(F.count("*").alias("pages"),
                                                 F.count_if("bad").alias("bad_pages"))
    outcomes = batch.record_outcomes().groupBy("entity").agg(
        F.count("*").alias("records"), F.count_if("ok").alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"))
    z = F.lit(0).cast("long")
    return page_counts.join(outcomes, "entity", "left").select(
        "entity", *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in _COUNT_COLS])


# ---------------------------------------------------------------- jobs over a folder

def stream_ingest_trades_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade pages of ``folder`` into a store seeded with its
    trades; returns the merged trades table once all pages are processed."""
    apply_plan_conf(spark)
    store = seeded_store(spark, folder, ["trades"])
    query = start_ingest(store, read_page_stream(spark, folder), [ENTITIES["trades"]],
                         f"{store.root}/_checkpoints/trades")
    query.awaitTermination()
    return store.read("trades")


def stream_ingest_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream market, event and tag pages into a seeded store; returns the
    row count of each merged table."""
    apply_plan_conf(spark)
    store = seeded_store(spark, folder, list(DIMENSIONS))
    entities = [ENTITIES[n] for n in DIMENSIONS]
    query = start_ingest(store, read_page_stream(spark, folder), entities,
                         f"{store.root}/_checkpoints/dimensions")
    query.awaitTermination()
    out = None
    for e in entities:
        part = store.read(e.name).agg(F.count("*").alias("row_count")).select(
            F.lit(e.feed).alias("entity"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def stream_ingest_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feed ingest counts kept current over the page stream."""
    apply_plan_conf(spark)
    store = TableStore(spark, run_dir(spark, "stream-counts"))
    query = start_ingest_counts(store, read_page_stream(spark, folder),
                                f"{store.root}/_checkpoints/counts")
    query.awaitTermination()
    return store.read(COUNT_TOTALS)
