"""Trading signals beyond the two whale reports.

These have no single agreed definition; each function documents the rule
it applies, built from the same tables and operators as the reports:

* ``insider_trading_detection``: outsized long-shot buys placed shortly
  before a market's scheduled end, weighted by how new the wallet is;
* ``arbitrage_gaps``: hours in which the latest prices of a binary
  market's two outcomes do not sum to one;
* ``market_order_flow``: net buying against selling per market and outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import utc_hour
from ..functions.values import trade_value
from ..sources.tables import read_market_events, read_markets, read_trades
from . import whales

# A long shot: an outcome bought at or below this price.
LONG_SHOT_PRICE = 0.30
# Buys this close to the market's end are "late".
LATE_WINDOW_HOURS = 72
# Wallets whose first trade is this recent are "new".
NEW_WALLET_DAYS = 7
# Prices of the two outcomes of a binary market should sum to one; larger
# gaps than this are reported.
ARBITRAGE_TOLERANCE = 0.02


def insider_trading_detection(trades: DataFrame, markets: DataFrame,
                              market_events: DataFrame | None = None,
                              percentile: float = whales.DEFAULT_PERCENTILE) -> DataFrame:
    """Buys above their market's whale threshold at a long-shot price.

    Only trades with at least one flag are returned: ``late`` (within LATE_WINDOW_HOURS before the market's
    end date) and ``new_wallet`` (the wallet's first trade is at most
    NEW_WALLET_DAYS earlier). score = 1 + late + new_wallet; the event's
    category, when known, is attached for review.
    """
    thresholds = whales.market_whale_thresholds(trades, percentile)
    wallets = (trades.where(F.col("proxy_wallet").isNotNull()).groupBy("proxy_wallet")
               # Trades of unknown time are stamped with the epoch and say nothing about age.
               .agg(F.min(F.when(F.col("timestamp").isNotNull(), F.col("trade_time"))).alias("first_trade_time"),
                    F.count("*").alias("wallet_trades")))
    ends = (markets.where(F.col("market_slug").isNotNull())
        .groupBy("market_slug").agg(F.max("end_date_iso").alias("end_date")))
    buys = (trades.where((F.col("side") == "BUY") & F.col("size").isNotNull()
                         & F.col("price").isNotNull() & (F.col("price") <= LONG_SHOT_PRICE)
                         & F.col("slug").isNotNull() & F.col("proxy_wallet").isNotNull())
            .select("trade_time", "proxy_wallet", "transaction_hash", "slug", "event_slug",
                    "outcome", "price", trade_value().alias("trade_value")))
    flagged = (buys.join(thresholds.select("slug", "threshold"), "slug")
               .where(F.col("trade_value").cast("double") > F.col("threshold"))
               .join(ends, F.col("slug") == F.col("market_slug"), "left")
               .join(wallets, "proxy_wallet"))
    hours_to_end = (F.unix_seconds("end_date") - F.unix_seconds("trade_time")) / 3600.0
    wallet_age = (F.unix_seconds("trade_time") - F.unix_seconds("first_trade_time")) / 86400.0
    late = F.coalesce((hours_to_end >= 0) & (hours_to_end <= LATE_WINDOW_HOURS), F.lit(False))
    new_wallet = F.coalesce(wallet_age.between(0, NEW_WALLET_DAYS), F.lit(False))
    out = flagged.select(
        "trade_time", "proxy_wallet", "transaction_hash", F.col("slug").alias("market_slug"),
        "event_slug", "outcome", "price", "trade_value",
        F.col("threshold").alias("market_whale_threshold"), hours_to_end.alias("hours_to_end"),
        wallet_age.alias("wallet_age_days"), "wallet_trades", late.alias("late"),
        new_wallet.alias("new_wallet"),
        (1 + late.cast("int") + new_wallet.cast("int")).alias("score")).where("late or new_wallet")
    if market_events is not None:
        cats = (market_events.where(F.col("slug").isNotNull()).groupBy("slug")
            .agg(F.max_by("category", F.struct("created_at", "id")).alias("category"))
            .withColumnRenamed("slug", "event_slug"))
        out = out.join(cats, "event_slug", "left")
    return out


def arbitrage_gaps(trades: DataFrame, markets: DataFrame,
                   tolerance: float = ARBITRAGE_TOLERANCE) -> DataFrame:
    """Per market slug and UTC hour: the last traded price of outcome 0 and
    of outcome 1 in that hour; rows where their sum differs from one by more
    than ``tolerance``. Only markets listing two outcomes are considered.
    Trades of unknown time are left out."""
    binary = (markets.where(F.col("market_slug").isNotNull()
                      & (F.size(F.try_variant_get(F.try_parse_json("outcomes"), "$",
                                                  "array<string>")) == 2))
        .select(F.col("market_slug").alias("slug")).distinct())
    t = (trades.where(F.col("price").isNotNull() & F.col("outcome_index").isin(0, 1) & F.col("timestamp").isNotNull())
         .join(binary, "slug", "left_semi")
         .withColumn("hour", utc_hour("trade_time")))
    last = (t.groupBy("slug", "hour")
            .agg(*[F.max_by(F.when(F.col("outcome_index") == i, F.col("price")),
                            F.when(F.col("outcome_index") == i,
                                   F.struct("trade_time", "transaction_hash"))).alias(f"price_{i}")
                   for i in (0, 1)],
                 F.count("*").alias("trades")))
    gap = (F.col("price_0") + F.col("price_1") - F.lit(1)).cast("double")
    return (last.where(F.col("price_0").isNotNull() & F.col("price_1").isNotNull())
            .select(F.col("slug").alias("market_slug"), "hour", "price_0", "price_1",
                    gap.alias("gap"), "trades")
            .where(F.abs(F.col("gap")) > tolerance))


def market_order_flow(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Order flow per market and outcome: buy and sell value and
    net flow = (buy - sell) / (buy + sell), in [-1, 1]."""
    names = (markets.where(F.col("market_slug").isNotNull())
                              .groupBy("market_slug").agg(F.first("question").alias("market_name")))
    v = trade_value()
    flows = (trades.where(F.col("slug").isNotNull() & F.col("size").isNotNull()
                          & F.col("price").isNotNull())
             .groupBy("slug", "outcome")
             .agg(F.sum(F.when(F.col("side") == "BUY", v).otherwise(0)).alias("buy_value"),
                  F.sum(F.when(F.col("side") == "SELL", v).otherwise(0)).alias("sell_value"),
                  F.count("*").alias("trades")))
    total = F.col("buy_value") + F.col("sell_value")
    net = F.try_divide((F.col("buy_value") - F.col("sell_value")).cast("double"),
                       total.cast("double"))
    return (flows.join(names, F.col("slug") == F.col("market_slug"))
            .select("market_slug", "market_name", "outcome", "buy_value", "sell_value",
                    "trades", net.alias("net_flow")))


def insider_trading_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    return insider_trading_detection(read_trades(spark, folder), read_markets(spark, folder),
                                     read_market_events(spark, folder))


def arbitrage_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return arbitrage_gaps(read_trades(spark, folder), read_markets(spark, folder))


def market_order_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_order_flow(read_trades(spark, folder), read_markets(spark, folder))
