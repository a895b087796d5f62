"""Fetched feed pages: unwrapping, routing and paging.

A fetched page is a row ``(page_seq, entity, fetched_at, body)``. Its body
is either a JSON array of records or an object whose ``data`` member holds
them; anything else holds no records, and a body that is not JSON at all is
a bad page. Records are exploded to one row per element with its 0-based
position, keeping the element as a VARIANT so it is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..schemas import FEED_TARGETS, PAGE_SIZE
from ..operators.ranking import global_positions
from ..session import apply_plan_conf
from .tables import read_feed_pages, read_markets


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``doc`` (the body as VARIANT, NULL if not JSON), ``parsed``
    and ``elements`` (the array of records, NULL when none)."""
    apply_plan_conf(pages.sparkSession)
    # The parser ignores what follows the first value. Inside brackets and inside braces,
    # anything after it breaks the text or shows as a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"doc":'), "body", F.lit("}")))
    single = F.col("_member").isNotNull() & F.try_variant_get("_listed", "$[1]", "variant").isNull()
    return (pages.withColumn("_listed", listed).withColumn("_member", member)
            .withColumn("doc", F.when(single, F.try_variant_get("_listed", "$[0]", "variant")))
            .drop("_listed", "_member")
            .withColumn("parsed", F.col("doc").isNotNull())
            .withColumn("elements", F.coalesce(
                F.try_variant_get("doc", "$", "array<variant>"),
                F.try_variant_get("doc", "$.data", "array<variant>"))))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record: page_seq, entity, fetched_at, pos, rec (VARIANT).

    Repeated pages and repeated elements are kept. Pages without records,
    including bad ones, give no rows.
    """
    return (parsed_pages(pages)
            .select("page_seq", "entity", "fetched_at",
                    F.posexplode("elements").alias("pos", "rec")))


def unwrap_feed_pages(pages: DataFrame) -> DataFrame:
    """Records as JSON text: page_seq, entity, fetched_at, pos, record."""
    return page_records(pages).select("page_seq", "entity", "fetched_at", "pos",
                                      F.to_json("rec").alias("record"))


def target_table(entity: Column) -> Column:
    """Stored table for a feed name; NULL for an unknown feed."""
    mapping = F.create_map(*[F.lit(x) for kv in FEED_TARGETS.items() for x in kv])
    return mapping[entity]


def route_feed_records(pages: DataFrame) -> DataFrame:
    """Per distinct feed name: its target table (NULL when unknown), pages
    (all of its rows, bad ones included) and records unwrapped from them."""
    per_page = parsed_pages(pages).select(
        "entity", F.when(F.col("elements").isNull(), 0).otherwise(F.size("elements")).alias("n"))
    return (per_page.groupBy("entity")
            .agg(F.count("*").alias("pages"), F.sum("n").cast("long").alias("records"))
            .select("entity", target_table(F.col("entity")).alias("target"), "pages", "records"))


def repeated_feed_pages(pages: DataFrame) -> DataFrame:
    """Pages that repeat an earlier page of the same feed byte for byte.

    Bodies are compared by a 256-bit digest plus length, so the grouping
    shuffles fixed-size keys instead of whole bodies; each repeat reports
    the first page_seq of its body and the number of copies.
    """
    keyed = pages.select("page_seq", "entity",
                         F.sha2(F.col("body"), 256).alias("digest"),
                         F.length("body").alias("len"))
    groups = (keyed.groupBy("entity", "digest", "len")
              .agg(F.min("page_seq").alias("first_page_seq"), F.count("*").alias("copies"))
              .where(F.col("copies") >= 2))
    return (keyed.join(groups, ["entity", "digest", "len"])
            .where(F.col("page_seq") != F.col("first_page_seq"))
            .select("page_seq", "entity", "first_page_seq", "copies"))


def ranked_by_creation(df: DataFrame, time_col: str = "created_at",
                       id_col: str = "market_id") -> DataFrame:
    """Rows with ``rank``, their 0-based position in creation order
    (creation time ascending, ties by id ascending)."""
    return global_positions(df, [F.col(time_col).asc(), F.col(id_col).asc()], "rank")


def page_slice(records: DataFrame, limit: int = PAGE_SIZE, offset: int = 200,
               time_col: str = "created_at", id_col: str = "market_id") -> DataFrame:
    """One page of records in creation order, as a limit/offset request
    returns it, with ``rank`` = 0-based position in that order.

    Rows are ranked by a distributed sort, so a far page costs no more than a near one.
    """
    ranked = ranked_by_creation(records, time_col, id_col)
    return (ranked.where((F.col("rank") >= offset) & (F.col("rank") < offset + limit))
            .select("rank", *records.columns))


def plan_feed_pages(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """How a paged fetch splits a feed served in creation order.

    Page k holds positions page_size*k .. page_size*(k+1)-1; fetching stops
    after the first short page, so a multiple of page_size ends with an
    empty page. Page sizes follow from the row count alone, which is one
    partial aggregate. One row per page: page_no, start_offset, records, last.
    """
    total = records.agg(F.count("*").alias("n"))
    last_no = (F.col("n") / page_size).cast("long")
    pages = total.select("n", last_no.alias("last_no"),
                         F.explode(F.sequence(F.lit(0).cast("long"), last_no)).alias("page_no"))
    start = F.col("page_no") * page_size
    return pages.select(
        "page_no", start.alias("start_offset"),
        F.least(F.lit(page_size).cast("long"), F.col("n") - start).alias("records"),
        (F.col("page_no") == F.col("last_no")).alias("last"))


# ---------------------------------------------------------------- jobs

def unwrap_feed_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return unwrap_feed_pages(read_feed_pages(spark, folder))


def route_feed_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_feed_records(read_feed_pages(spark, folder))


def repeated_feed_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_feed_pages(read_feed_pages(spark, folder))


def page_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_slice(read_markets(spark, folder))


def plan_feed_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return plan_feed_pages(read_markets(spark, folder))
