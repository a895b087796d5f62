"""Batch ingest of fetched feed pages into the stored tables.

pages -> unwrap -> route by feed name -> normalize per entity -> split off
rejects -> keyed merge of the touched dates -> one commit for all tables.

Every fetched page and record is accounted for: a record is accepted or
rejected (``received = accepted + rejected``), and every reject keeps its
raw text, page and position with a reason:

* ``bad_page``: the page body is not JSON (position NULL, record = body);
* ``unknown_entity``: a record of a feed name with no target table;
* ``missing_key``: a conflict-key field is absent or null;
* ``bad_value``: any other field cannot be read as its column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.fold import affected_keys, key_actions, key_versions, merge_versions
from ..operators.components import staged
from ..operators.normalize import (BAD_PAGE, UNKNOWN_ENTITY, accepted, normalize_records,
                                   rejected)
from ..schemas import ENTITIES, ENTITY_BY_FEED, MARKETS, PAGE_SIZE, TRADES, Entity
from ..session import run_dir
from ..sources.feed import page_records, parsed_pages
from ..sources.tables import read_feed_pages, read_stored, read_table
from .store import TableStore, date_part

REJECT_COLUMNS = ["page_seq", "pos", "entity", "reason", "label", "record"]
KNOWN_FEEDS = list(ENTITY_BY_FEED)


class FeedBatch:
    """The records of a set of pages, unwrapped once and normalized per
    entity. Page bodies are parsed once; with ``stage`` the parsed pages
    are written once, so every entity's pass, the rejects and the counts read
    them without parsing page bodies again."""

    def __init__(self, pages: DataFrame, stage: bool = True,
                 entities: list[Entity] | None = None):
        # Entities whose records these pages may hold; others hold none.
        self.entities = entities or list(ENTITIES.values())
        parsed = parsed_pages(pages).select(
            "page_seq", "entity", "fetched_at", "parsed", "elements",
            F.when(~F.col("parsed"), F.col("body")).alias("bad_body"))
        self.pages = staged(parsed, "pages") if stage else parsed
        self.records = self.pages.select("page_seq", "entity", "fetched_at",
                                         F.posexplode("elements").alias("pos", "rec"))
        self._normalized: dict[str, DataFrame] = {}

    def page_info(self) -> DataFrame:
        """Per page: page_seq, entity, parsed and n (records unwrapped)."""
        n = F.when(F.col("elements").isNull(), 0).otherwise(F.size("elements"))
        return self.pages.select("page_seq", "entity", "parsed", n.alias("n"))

    def normalized(self, entity: Entity) -> DataFrame:
        if entity.name not in self._normalized:
            self._normalized[entity.name] = normalize_records(self.records, entity)
        return self._normalized[entity.name]

    def pin(self, entity: Entity, df: DataFrame) -> None:
        """Replace an entity's normalized rows with an already written copy."""
        self._normalized[entity.name] = df

    def accepted(self, entity: Entity) -> DataFrame:
        return accepted(self.normalized(entity), entity)

    def unknown_records(self) -> DataFrame:
        return self.records.where(~F.col("entity").isin(*KNOWN_FEEDS))

    def rejects(self) -> DataFrame:
        bad_pages = (self.pages.where(~F.col("parsed"))
                     .select("page_seq", F.lit(None).cast("int").alias("pos"), "entity",
                             F.lit(BAD_PAGE).alias("reason"),
                             F.lit(None).cast("string").alias("label"),
                             F.col("bad_body").alias("record")))
        unknown = self.unknown_records().select(
            "page_seq", "pos", "entity", F.lit(UNKNOWN_ENTITY).alias("reason"),
            F.lit(None).cast("string").alias("label"), F.to_json("rec").alias("record"))
        out = bad_pages.unionByName(unknown)
        for e in self.entities:
            out = out.unionByName(rejected(self.normalized(e), e))
        return out.select(*REJECT_COLUMNS)

    def record_outcomes(self) -> DataFrame:
        """One row per record: page_seq, entity, ok (accepted or not)."""
        out = self.unknown_records().select("page_seq", "entity", F.lit(False).alias("ok"))
        for e in self.entities:
            out = out.unionByName(self.normalized(e).select(
                "page_seq", F.lit(e.feed).alias("entity"), F.col("_reason").isNull().alias("ok")))
        return out


# ---------------------------------------------------------------- reports on pages

def quarantine_rejects(pages: DataFrame) -> DataFrame:
    """Every page or record that cannot be loaded, with its reason."""
    return FeedBatch(pages).rejects()


def reject_reasons(pages: DataFrame) -> DataFrame:
    """Rejects per feed and reason, with the number of pages they came from."""
    return (quarantine_rejects(pages).groupBy("entity", "reason")
            .agg(F.count("*").alias("rejects"), F.countDistinct("page_seq").alias("pages")))


def ingest_counts(pages: DataFrame, batch: FeedBatch | None = None) -> DataFrame:
    """Per page: parsed, received, accepted, rejected and short (fewer than
    a page size of records). Repeated pages are counted again."""
    batch = batch or FeedBatch(pages)
    per_page = (batch.record_outcomes().groupBy("page_seq")
                .agg(F.count("*").alias("received"),
                     F.count_if(F.col("ok")).alias("accepted")))
    meta = batch.page_info().select("page_seq", "entity", "parsed")
    joined = meta.join(per_page, "page_seq", "left")
    received = F.coalesce("received", F.lit(0)).cast("int")
    acc = F.coalesce("accepted", F.lit(0)).cast("int")
    return joined.select("page_seq", "entity", "parsed", received.alias("received"),
                         acc.alias("accepted"), (received - acc).alias("rejected"),
                         (received < PAGE_SIZE).alias("short"))


def normalize_entity(pages: DataFrame, entity: Entity) -> DataFrame:
    """Accepted, typed rows of one entity with their page_seq and pos."""
    norm = normalize_records(page_records(pages), entity)
    return norm.where(F.col("_reason").isNull()).select("page_seq", "pos", *entity.columns)


# ---------------------------------------------------------------- merges without writing

def upsert_affected_keys(stored: dict[str, DataFrame], pages: DataFrame) -> DataFrame:
    """Keys each table's merge touched, inserted or updated, with the number
    of records per key."""
    batch = FeedBatch(pages)
    out = None
    for e in ENTITIES.values():
        versions = staged(key_versions(batch.accepted(e), e), f"versions-{e.name}")
        keys = affected_keys(key_actions(stored[e.name], versions, e), e)
        out = keys if out is None else out.unionByName(keys)
    return out


STATUS_FLAGS = ("active", "closed", "archived", "accepting_orders")


def market_status_changes(markets: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored markets whose status flags a feed merge changed (null against
    a value counts as a change), with old and new values."""
    versions = key_versions(FeedBatch(pages, stage=False).accepted(MARKETS), MARKETS).select(*MARKETS.key, "last")
    changed = F.lit(False)
    for c in STATUS_FLAGS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"last.{c}"))
    return markets.join(versions, list(MARKETS.key)).where(changed).select(
        "market_id", "created_at", "market_slug",
        *[x for c in STATUS_FLAGS for x in (F.col(c).alias(f"old_{c}"), F.col(f"last.{c}").alias(f"new_{c}"))])


# ---------------------------------------------------------------- merges into a store

def merge_into_store(store: TableStore, run: str, entity: Entity, batch_rows: DataFrame) -> DataFrame:
    """Merge accepted rows into the store's table; returns the keys they touch, with their action.

    Only the UTC dates of the batch's keys are read and written. They are few, so the driver may hold them.
    """
    versions = store.stage(run, f"versions_{entity.name}", key_versions(batch_rows, entity))
    dates = [row.part for row in versions.select(date_part(entity.name).alias("part")).distinct().collect()]
    stored = store.read(entity.name, dates, places=True)
    store.write(run, entity.name, merge_versions(stored, versions, entity))
    return key_actions(stored, versions, entity)


def page_label(pages: DataFrame) -> str:
    """A name for a set of pages, the same whenever they are loaded."""
    n, first, last, mix = pages.agg(F.count("*"), F.min("page_seq"), F.max("page_seq"), F.bit_xor(F.xxhash64("page_seq"))).first()
    return f"{n}-{first}-{last}-{mix}"


def ingest_pages(store: TableStore, pages: DataFrame, entities: list[Entity] | None = None,
                 label: str | None = None) -> DataFrame:
    """Load pages into the store; returns per-feed counts.

    All merged tables change with one commit, so a failure before it leaves the
    stored tables as they were, and a rerun on the same pages yields the same
    tables. Rejects are kept under ``label``, those of a rerun in place of its
    first run's. The counts are computed when they are read.
    """
    entities = entities or list(ENTITIES.values())
    run = store.new_run()
    feeds = [e.feed for e in entities]
    pages = pages.where(F.col("entity").isin(*feeds) | ~F.col("entity").isin(*KNOWN_FEEDS))
    batch = FeedBatch(pages, entities=entities)
    affected = {}
    for e in entities:
        batch.pin(e, store.stage(run, f"normalized_{e.name}", batch.normalized(e)))
        affected[e.name] = merge_into_store(store, run, e, batch.accepted(e))
    store.write_rejects(label or page_label(pages), batch.rejects())
    store.commit(run)
    return _feed_counts(batch, affected)


def _feed_counts(batch: FeedBatch, affected: dict[str, DataFrame]) -> DataFrame:
    """Per feed: pages, bad pages, records, accepted, rejected, and the
    distinct keys the merge inserted and updated."""
    per_page = batch.page_info()
    page_counts = per_page.groupBy("entity").agg(
        F.count("*").alias("pages"), F.count_if(~F.col("parsed")).alias("bad_pages"),
        F.sum("n").cast("long").alias("records"))
    outcomes = batch.record_outcomes().groupBy("entity").agg(
        F.count_if(F.col("ok")).alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"))
    actions = None
    for name, keys in affected.items():
        a = keys.select("action").groupBy(F.lit(ENTITIES[name].feed).alias("entity")).agg(
            F.count_if(F.col("action") == "inserted").alias("inserted"),
            F.count_if(F.col("action") == "updated").alias("updated"))
        actions = a if actions is None else actions.unionByName(a)
    out = page_counts.join(outcomes, "entity", "left")
    if actions is not None:
        out = out.join(actions, "entity", "left")
    else:
        out = out.withColumn("inserted", F.lit(0)).withColumn("updated", F.lit(0))
    z = F.lit(0).cast("long")
    return out.select("entity", "pages", "bad_pages",
                      F.coalesce("records", z).alias("records"),
                      F.coalesce("accepted", z).cast("long").alias("accepted"),
                      F.coalesce("rejected", z).cast("long").alias("rejected"),
                      F.coalesce("inserted", z).cast("long").alias("inserted"),
                      F.coalesce("updated", z).cast("long").alias("updated"))


def seeded_store(spark: SparkSession, folder: str, names: list[str] | None = None) -> TableStore:
    """A new store under the shared folder that starts from the folder's tables."""
    store = TableStore(spark, run_dir(spark, "store"))
    stored = read_stored(spark, folder)
    store.seed({n: df for n, df in stored.items() if names is None or n in names})
    return store


# ---------------------------------------------------------------- jobs over a folder

def ingest_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder)
    return ingest_pages(store, read_feed_pages(spark, folder))


def _upsert_job(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    store = seeded_store(spark, folder, [entity.name])
    pages = read_feed_pages(spark, folder).where(F.col("entity") == entity.feed)
    ingest_pages(store, pages, [entity])
    return store.read(entity.name)


def upsert_trades_job(spark, folder):
    return _upsert_job(spark, folder, ENTITIES["trades"])


def upsert_markets_job(spark, folder):
    return _upsert_job(spark, folder, ENTITIES["markets"])


def upsert_market_events_job(spark, folder):
    return _upsert_job(spark, folder, ENTITIES["market_events"])


def upsert_tags_job(spark, folder):
    return _upsert_job(spark, folder, ENTITIES["tags"])


def upsert_affected_keys_job(spark, folder):
    return upsert_affected_keys(read_stored(spark, folder), read_feed_pages(spark, folder))


def market_status_changes_job(spark, folder):
    return market_status_changes(read_table(spark, folder, "markets"),
                                 read_feed_pages(spark, folder))


def quarantine_rejects_job(spark, folder):
    """Write the rejects of all pages to a store's reject table and return it."""
    store, pages = TableStore(spark, run_dir(spark, "store")), read_feed_pages(spark, folder)
    store.write_rejects(page_label(pages), quarantine_rejects(pages))
    return store.read_rejects()


def reject_reasons_job(spark, folder):
    return reject_reasons(read_feed_pages(spark, folder))


def ingest_counts_job(spark, folder):
    return ingest_counts(read_feed_pages(spark, folder))


def normalize_trades_job(spark, folder):
    return normalize_entity(read_feed_pages(spark, folder), ENTITIES["trades"])


def normalize_markets_job(spark, folder):
    return normalize_entity(read_feed_pages(spark, folder), ENTITIES["markets"])


def normalize_market_events_job(spark, folder):
    return normalize_entity(read_feed_pages(spark, folder), ENTITIES["market_events"])


def normalize_tags_job(spark, folder):
    return normalize_entity(read_feed_pages(spark, folder), ENTITIES["tags"])
