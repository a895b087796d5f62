"""Wallets that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import staged
from ..sources.tables import read_trades

# Two purchases at most this far apart count as made together.
TOGETHER_SECONDS = 60
LEAST_MARKETS = 2
# At most about so many meetings of two wallets are gathered in one task.
MEETINGS_PER_TASK = 2_000_000


def _numbered(values: DataFrame, number: str) -> DataFrame:
    """Distinct ``values`` with a number for each, written once so that it stays the same."""
    return staged(values.withColumn(number, F.monotonically_increasing_id()), f"{number}-numbers")


def synchronized_wallets(trades: DataFrame) -> DataFrame:
    """Pairs of wallets that bought the same outcome within a minute of each other, in two markets or more.

    Time is cut into spans of a minute. Wallets in one span are together; for
    neighbouring spans, a wallet's last purchase in the first and another's first
    in the second decide. So each wallet has one row in a span, however often it buys.
    Wallets that buy in a single market can't be in a pair and are left out first.

    Crowded spans make many pairs, so these hold numbers in place of addresses, and
    are dealt out to more tasks the more there may be.
    """
    bought = trades.where(F.col("side") == "BUY").dropna(subset=["proxy_wallet", "condition_id", "outcome_index", "timestamp"])
    micros, length = F.unix_micros("trade_time"), TOGETHER_SECONDS * 1_000_000
    busy = _numbered(bought.select("proxy_wallet", "condition_id").distinct().groupBy("proxy_wallet")
                     .agg(F.count("*").alias("markets")).where(F.col("markets") >= LEAST_MARKETS), "wallet")
    markets = _numbered(bought.select("condition_id").distinct(), "market")
    spans = staged(bought.groupBy("condition_id", "outcome_index", "proxy_wallet", F.floor(micros / length).alias("span"))
                   .agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
                   .join(busy, "proxy_wallet").join(markets, "condition_id")
                   .select("market", "outcome_index", "span", "wallet", "first", "last"), "spans")
    a = spans.select("market", "outcome_index", F.explode(F.array("span", F.col("span") + 1)).alias("at"), "span", "last",
                     F.col("wallet").alias("a"))
    b = spans.select("market", "outcome_index", F.col("span").alias("at"), "first", F.col("wallet").alias("b"))
    same_span, close = F.col("span") == F.col("at"), F.col("first") - F.col("last") <= length
    together = a.join(b, ["market", "outcome_index", "at"]).where(
        F.when(same_span, F.col("a") < F.col("b")).otherwise((F.col("a") != F.col("b")) & close))
    # n wallets in a span meet n * n / 2 times there, and with the next span's at most as often as both spans' squares say.
    crowds = spans.groupBy("market", "outcome_index", "span").agg(F.count("*").cast("double").alias("n"))
    meetings = crowds.agg(F.sum(1.5 * F.col("n") * F.col("n"))).first()[0] or 0
    pairs = (together.select("market", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .repartition(8 + int(meetings / MEETINGS_PER_TASK), "a", "b")
             .distinct().groupBy("a", "b").agg(F.count("*").alias("shared_markets")).where(F.col("shared_markets") >= LEAST_MARKETS))
    for x in "ab":
        pairs = pairs.join(busy.select(F.col("wallet").alias(x), F.struct("proxy_wallet", "markets").alias(f"by_{x}")), x)
    lesser, greater = F.least("by_a", "by_b"), F.greatest("by_a", "by_b")
    return pairs.select(lesser["proxy_wallet"].alias("wallet_a"), greater["proxy_wallet"].alias("wallet_b"), "shared_markets",
                        lesser["markets"].alias("markets_a"), greater["markets"].alias("markets_b"))


def synchronized_wallets_job(spark: SparkSession, folder: str) -> DataFrame:
    return synchronized_wallets(read_trades(spark, folder))
