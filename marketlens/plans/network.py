"""Networks of markets and events.

Both networks are connected components over an edge table: markets hang
together through the events they belong to, events also through parents and
sub-events. Edges lead from each event to its markets, never between pairs of
markets, so no group is expanded into all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.components import connected_components, staged
from ..sources.tables import read_market_events, read_markets, read_table, read_trades

# Kinds of nodes in one graph; market slugs sort first and name the networks.
MARKET, EVENT = "0", "1"


def slug_edges(trades: DataFrame, markets: DataFrame, market_events: DataFrame, event_markets: DataFrame) -> DataFrame:
    """Distinct (event_slug, slug) pairs with their trades: pairs that trades name and, with none, those that events list.

    Markets without an event have a null event_slug.
    """
    none = F.lit(0).cast("long").alias("trades")
    traded = (trades.where(F.col("event_slug").isNotNull() & F.col("slug").isNotNull())
              .groupBy("event_slug", "slug").agg(F.count("*").alias("trades")))
    slugs = markets.where(F.col("market_slug").isNotNull()).select("market_id", F.col("market_slug").alias("slug")).distinct()
    events = market_events.where(F.col("slug").isNotNull()).select(F.col("id").alias("event_id"), F.col("slug").alias("event_slug")).distinct()
    listed = event_markets.join(events, "event_id").join(slugs, "market_id").select("event_slug", "slug", none)
    alone = slugs.select(F.lit(None).cast("string").alias("event_slug"), "slug", none)
    return traded.union(listed).union(alone).groupBy("event_slug", "slug").agg(F.sum("trades").alias("trades"))


def connected_labels(edges: DataFrame) -> DataFrame:
    """Per market slug: ``network_id``, the smallest slug of its component."""
    market = F.concat(F.lit(MARKET), "slug")
    nodes = edges.select(F.coalesce(F.concat(F.lit(EVENT), "event_slug"), market).alias("a"), market.alias("b"))
    return (connected_components(nodes).where(F.startswith("node", F.lit(MARKET)))
            .select(F.substr("node", F.lit(2)).alias("slug"), F.substr("component", F.lit(2)).alias("network_id")))


def slug_network(trades: DataFrame, markets: DataFrame, market_events: DataFrame, event_markets: DataFrame) -> DataFrame:
    """Per market slug, traded or not: its network id, how many markets and events the
    network holds, and the slug's own trades that name an event."""
    edges = staged(slug_edges(trades, markets, market_events, event_markets), "slug-edges")
    labels = connected_labels(edges)
    per_slug = edges.groupBy("slug").agg(F.sum("trades").alias("trades"))
    sizes = (edges.join(labels, "slug").groupBy("network_id")
             .agg(F.countDistinct("slug").alias("network_markets"),
                  F.countDistinct("event_slug").alias("network_events")))
    return (labels.join(sizes, "network_id").join(per_slug, "slug")
            .select("slug", "network_id", "network_markets", "network_events",
                    F.col("trades").cast("long")))


def _strings(json_array: str) -> Column:
    """The strings in a JSON array held as text; null if it is no array."""
    members = F.try_variant_get(F.try_parse_json(json_array), "$", "array<variant>")
    return F.transform(F.filter(members, lambda m: F.schema_of_variant(m) == "STRING"),
                       lambda m: F.try_variant_get(m, "$", "string"))


def event_families(market_events: DataFrame, event_markets: DataFrame, markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Events connected through parents, sub-events and shared markets, with
    each family's size, untraded markets and latest volume."""
    ids = market_events.select("id").distinct()
    known = event_markets.join(ids, F.col("event_id") == F.col("id"), "left_semi").select("event_id", "market_id").distinct()
    parents = market_events.select("id", F.col("parent_event").alias("other")).join(
        ids.withColumnRenamed("id", "other"), "other", "left_semi")
    # An event has many snapshots, which mostly name the same sub-events.
    children = (market_events.select("id", F.explode(_strings("sub_events")).alias("slug")).distinct()
                .join(market_events.select("slug", F.col("id").alias("other")).distinct(), "slug"))
    first = known.groupBy("market_id").agg(F.min("event_id").alias("other"))
    shared = known.join(first, "market_id").select(F.col("event_id").alias("id"), "other")
    links = (parents.select("id", "other").union(children.select("id", "other")).union(shared)
             .union(ids.select("id", F.col("id").alias("other"))).distinct())
    families = connected_components(links).select(F.col("node").alias("event_id"), F.col("component").alias("family_id"))

    latest = market_events.groupBy(F.col("id").alias("event_id")).agg(F.max_by("volume", "created_at").alias("volume"))
    sizes = families.join(latest, "event_id").groupBy("family_id").agg(
        F.count("*").alias("events"), F.sum(F.coalesce("volume", F.lit(0))).cast("decimal(34,6)").alias("volume"))
    traded = (markets.join(trades.select("condition_id").distinct(), "condition_id", "left_semi")
              .select("market_id", F.lit(1).alias("traded")).distinct())
    listed = (known.join(families, "event_id").select("family_id", "market_id").distinct().join(traded, "market_id", "left")
              .groupBy("family_id").agg(F.count("*").alias("markets"), F.count_if(F.col("traded").isNull()).alias("untraded_markets")))
    none = F.lit(0).cast("long")
    return sizes.join(listed, "family_id", "left").select(
        "family_id", "events", F.coalesce("markets", none).alias("markets"),
        F.coalesce("untraded_markets", none).alias("untraded_markets"), "volume")


def slug_network_job(spark: SparkSession, folder: str) -> DataFrame:
    return slug_network(read_trades(spark, folder), read_markets(spark, folder), read_market_events(spark, folder),
                        read_table(spark, folder, "event_markets"))


def event_families_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_families(read_market_events(spark, folder), read_table(spark, folder, "event_markets"),
                          read_markets(spark, folder), read_trades(spark, folder))
