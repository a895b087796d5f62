"""Whale reports: outsized trades and outsized positions.

* ``whale_trades``: trades in a time range whose value exceeds their own
  market's all-history percentile of trade value (default the 90th).
* ``whale_positions``: wallet positions built in a time range (traded value
  per wallet, market, side and outcome) that exceed a share of the market's
  stored lifetime volume, with the wallet's latest display name.

Both read the stored ``trades`` and ``markets`` tables. The join between
them is ``trades.slug = markets.market_slug`` (exact text); a slug held by
two markets rows yields two report rows, and a slug with none yields none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.values import exceeds_share, has_value, share_percent, trade_value
from ..operators.latest import latest_per_group
from ..operators.percentile import approx_percentile, exact_percentile
from ..sources.tables import read_markets, read_trades

UTC = dt.timezone.utc
# Default report range: the last month of trading, both ends inclusive.
DEFAULT_START = dt.datetime(2025, 11, 1, tzinfo=UTC)
DEFAULT_END = dt.datetime(2025, 12, 1, tzinfo=UTC)
DEFAULT_PERCENTILE = 0.9
# The executed share threshold is 1%; the documented example uses 10%.
DEFAULT_MIN_SHARE = 1.0
DOCUMENTED_MIN_SHARE = 10.0
# Approximate thresholds: sketch accuracy, i.e. a rank error of n / accuracy.
APPROX_ACCURACY = 10_000

WHALE_TRADE_COLUMNS = ["trade_time", "proxy_wallet", "side", "trade_value",
                       "market_whale_threshold", "market_name", "market_slug"]
WHALE_POSITION_COLUMNS = ["proxy_wallet", "name", "pseudonym", "market_name", "market_slug",
                          "side", "outcome", "user_position_volume", "total_market_volume",
                          "position_market_share_percent"]


def in_range(col: str, start, end):
    """Inclusive time-range predicate; literal bounds reach the Parquet scan."""
    return F.col(col).between(F.lit(start), F.lit(end))


def within(trades: DataFrame, start, end) -> DataFrame:
    """Trades with trade_time in [start, end]."""
    return trades.where(in_range("trade_time", start, end))


def valued_trades(trades: DataFrame) -> DataFrame:
    return trades.where(has_value())


# ---------------------------------------------------------------- thresholds

def market_whale_thresholds(trades: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Each market's all-history continuous percentile of trade value.

    One row per non-null slug among trades with size and price:
    ``slug, trades, threshold``. Every repeated row counts. The hottest
    market is computed exactly, like the rest (see ``exact_percentile``).
    """
    base = (valued_trades(trades).where(F.col("slug").isNotNull())
            .select("slug", trade_value().alias("value")))
    return exact_percentile(base, ["slug"], "value", percentile,
                            out_col="threshold", count_col="trades")


def approx_market_thresholds(trades: DataFrame, percentile: float = DEFAULT_PERCENTILE,
                             accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``market_whale_thresholds`` but from a mergeable quantile sketch:
    the threshold is a data value within n / accuracy ranks of the exact
    position. The per-market trade count is exact."""
    base = (valued_trades(trades).where(F.col("slug").isNotNull())
            .select("slug", trade_value().alias("value")))
    return approx_percentile(base, ["slug"], "value", percentile, accuracy=accuracy,
                             out_col="threshold", count_col="trades")


def approx_market_traders(trades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per non-null slug: exact trade rows and an approximate count of
    distinct non-null wallets.

    Uses a mergeable HLL sketch with 2^lg_config_k buckets (relative standard
    error about 1.04 / sqrt(2^k), 0.8% at k = 14); small sets are kept as
    exact hash lists, so small markets come out exact. Sketches merge
    map-side, so a hot market never gathers its wallets in one task.
    """
    return (trades.where(F.col("slug").isNotNull())
            .groupBy("slug")
            .agg(F.count("*").alias("trades"),
                 # The sketch passes over empty strings, so every wallet gets a character.
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("w"), "proxy_wallet"), lg_config_k))
                 .alias("traders")))


# ---------------------------------------------------------------- whale trades

def _markets_by_slug(markets: DataFrame) -> DataFrame:
    m = markets.where(F.col("market_slug").isNotNull()).select(
        F.col("market_slug"), F.col("question").alias("market_name"))
    return m


def whale_trades_against(trades: DataFrame, markets: DataFrame, thresholds: DataFrame,
                         start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trades in [start, end] whose value exceeds their market's threshold
    (strictly, compared as double), one row per matching markets row,
    newest first. ``thresholds`` has ``slug, threshold``."""
    recent = (within(valued_trades(trades), start, end).where(F.col("slug").isNotNull())
              .select("trade_time", "proxy_wallet", "side", "slug",
                      trade_value().alias("trade_value")))
    joined = (recent
              .join(thresholds.select("slug", F.col("threshold").alias("market_whale_threshold")),
                    "slug")
              .where(F.col("trade_value").cast("double") > F.col("market_whale_threshold"))
              .join(_markets_by_slug(markets), F.col("slug") == F.col("market_slug")))
    return (joined.select(*WHALE_TRADE_COLUMNS)
            .orderBy(F.col("trade_time").desc()))


def active_slugs(trades: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Slugs with a valued trade in [start, end]: the only markets whose
    thresholds a report over that range needs."""
    return (within(valued_trades(trades), start, end).where(F.col("slug").isNotNull())
            .select("slug").distinct())


def whale_trades(trades: DataFrame, markets: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                 percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Whale trades: the threshold uses all history, the range only picks
    which trades are judged. Thresholds are computed only for markets that
    traded in the range (all of their history still counts)."""
    history = trades.join(active_slugs(trades, start, end), "slug", "left_semi")
    thresholds = market_whale_thresholds(history, percentile)
    return whale_trades_against(trades, markets, thresholds, start, end)


def approx_whale_trades(trades: DataFrame, markets: DataFrame, start=DEFAULT_START,
                        end=DEFAULT_END, percentile: float = DEFAULT_PERCENTILE,
                        accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Whale trades judged against sketch thresholds: one shuffle-light
    aggregation instead of an exact selection, for very large markets."""
    thresholds = approx_market_thresholds(trades, percentile, accuracy)
    return whale_trades_against(trades, markets, thresholds, start, end)


# ---------------------------------------------------------------- positions

def wallet_positions(trades: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Traded value per (proxy_wallet, slug, side, outcome) in [start, end].

    Nulls form their own groups; buys and sells are never netted. Partial
    aggregation runs map-side, so hot wallets or markets shrink before the
    shuffle.
    """
    return (within(valued_trades(trades), start, end)
            .groupBy("proxy_wallet", "slug", "side", "outcome")
            .agg(F.count("*").alias("trades"), F.sum(trade_value()).alias("volume")))


def latest_wallet_profiles(trades: DataFrame) -> DataFrame:
    """Each wallet's name and pseudonym as of its newest trade over all
    history (greatest trade_time, then transaction_hash, then condition_id;
    nulls count as greatest), even if they are null there."""
    wallets = trades.where(F.col("proxy_wallet").isNotNull()).select(
        "proxy_wallet", "trade_time", "transaction_hash", "condition_id", "name", "pseudonym")
    out = latest_per_group(wallets, ["proxy_wallet"],
                           ["trade_time", "transaction_hash", "condition_id"],
                           ["name", "pseudonym", "trade_time"], count_col="trades")
    return out.select("proxy_wallet", "name", "pseudonym",
                      F.col("trade_time").alias("last_trade_time"), "trades")


def outsized_positions(positions: DataFrame, markets: DataFrame, min_share_percent: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Those of ``wallet_positions`` that exceed a share of their market's lifetime volume, with the market's name."""
    # Markets without positive volume drop out before any division.
    live = (markets.where(F.col("volume_num") > 0).select(
        "market_slug", F.col("question").alias("market_name"), F.col("volume_num").alias("total_market_volume")))
    volume, total = F.col("volume"), F.col("total_market_volume")
    return (positions.where(F.col("proxy_wallet").isNotNull()).join(live, F.col("slug") == F.col("market_slug"))
            .where(exceeds_share(volume, total, min_share_percent))
            .select("proxy_wallet", "market_name", "market_slug", "side", "outcome", volume.alias("user_position_volume"),
                    "total_market_volume", share_percent(volume, total).alias("position_market_share_percent")))


def with_profiles(outsized: DataFrame, profiles: DataFrame) -> DataFrame:
    """The report: outsized positions with their wallet's name, by share, then position, both descending."""
    return (outsized.join(profiles.select("proxy_wallet", "name", "pseudonym"), "proxy_wallet").select(*WHALE_POSITION_COLUMNS)
            .orderBy(F.col("position_market_share_percent").desc(), F.col("user_position_volume").desc()))


def whale_positions(trades: DataFrame, markets: DataFrame, start=DEFAULT_START,
                    end=DEFAULT_END, min_share_percent: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Positions above ``min_share_percent`` of their market's lifetime volume."""
    outsized = outsized_positions(wallet_positions(trades, start, end), markets, min_share_percent)
    # Profiles are needed only for wallets that passed the share test.
    flagged = outsized.select("proxy_wallet").distinct()
    return with_profiles(outsized, latest_wallet_profiles(trades.join(flagged, "proxy_wallet", "left_semi")))


# ---------------------------------------------------------------- enrichment

def trades_with_market_names(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Every trade joined to each markets row holding its slug: the 21
    trade columns plus market_id, market_name and volume_num."""
    m = (markets.where(F.col("market_slug").isNotNull()).select(
        "market_slug", "market_id", F.col("question").alias("market_name"), "volume_num"))
    return (trades.join(m, trades["slug"] == m["market_slug"])
            .select(*trades.columns, "market_id", "market_name", "volume_num"))


def whale_wallet_watchlist(trades: DataFrame, markets: DataFrame, start=DEFAULT_START,
                           end=DEFAULT_END, percentile: float = DEFAULT_PERCENTILE,
                           min_share_percent: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Wallets flagged by either report, with row counts and the strongest
    signal of each: largest whale trade value and largest market share."""
    wt = (whale_trades(trades, markets, start, end, percentile)
          .where(F.col("proxy_wallet").isNotNull())
          .groupBy("proxy_wallet")
          .agg(F.count("*").alias("whale_trade_rows"),
               F.max("trade_value").alias("max_trade_value")))
    wp = (whale_positions(trades, markets, start, end, min_share_percent)
          .groupBy("proxy_wallet")
          .agg(F.count("*").alias("whale_position_rows"),
               F.max("position_market_share_percent").alias("max_share_percent")))
    return (wt.join(wp, "proxy_wallet", "full_outer")
            .select("proxy_wallet",
                    F.coalesce("whale_trade_rows", F.lit(0)).cast("long").alias("whale_trade_rows"),
                    F.coalesce("whale_position_rows", F.lit(0)).cast("long")
                    .alias("whale_position_rows"),
                    "max_trade_value", "max_share_percent"))


# ---------------------------------------------------------------- jobs over a folder

def whale_trades_job(spark: SparkSession, folder: str) -> DataFrame:
    return whale_trades(read_trades(spark, folder), read_markets(spark, folder))


def whale_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return whale_positions(read_trades(spark, folder), read_markets(spark, folder))


def whale_positions_documented_job(spark: SparkSession, folder: str) -> DataFrame:
    return whale_positions(read_trades(spark, folder), read_markets(spark, folder),
                           min_share_percent=DOCUMENTED_MIN_SHARE)


def market_whale_thresholds_job(spark: SparkSession, folder: str) -> DataFrame:
    return market_whale_thresholds(read_trades(spark, folder))


def approx_market_thresholds_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_market_thresholds(read_trades(spark, folder))


def approx_whale_trades_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_whale_trades(read_trades(spark, folder), read_markets(spark, folder))


def approx_market_traders_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_market_traders(read_trades(spark, folder))


def wallet_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return wallet_positions(read_trades(spark, folder))


def latest_wallet_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_wallet_profiles(read_trades(spark, folder))


def trades_with_market_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return trades_with_market_names(read_trades(spark, folder), read_markets(spark, folder))


def whale_wallet_watchlist_job(spark: SparkSession, folder: str) -> DataFrame:
    return whale_wallet_watchlist(read_trades(spark, folder), read_markets(spark, folder))
