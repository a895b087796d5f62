"""Whale reports kept current while trades stream in.

A new trade moves its market's all-history threshold and its wallet's positions
and latest profile, so earlier verdicts can flip: the reports are final states,
not append-only logs.

* Whale trades need all values of a market, so valued trades are kept in a log
  of buckets by market. A micro-batch appends its rows, reads the buckets that
  they fell into and replaces those buckets' part of the report.
* Whale positions need sums only. The store keeps each wallet's traded value by
  market, side and outcome, and its newest profile, in buckets by wallet. A
  micro-batch adds its own sums to the buckets it touches; trades are never read again.

Rows may arrive in any order and split: after all rows have arrived the reports
equal the batch reports over the whole table. The id of the last micro-batch is
committed together with what it changed, and a log partition belongs to one
micro-batch, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import has_value
from ..operators.latest import latest_per_group
from ..plans import whales
from ..plans.store import TableStore
from ..schemas import TRADES
from ..session import apply_plan_conf, run_dir
from ..sources.tables import read_markets
from .ingest import read_stream, start_batches

BUCKETS = 64
LOG, WHALE_TRADES = "trade_log", "whale_trades"
POSITIONS, PROFILES = "wallet_positions", "wallet_profiles"
_LOG_COLUMNS = ["trade_time", "proxy_wallet", "side", "slug", "size", "price"]
_PROFILE_ORDER = ["trade_time", "transaction_hash", "condition_id"]


def _bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


def _touched(rows: DataFrame, key: str) -> list[int]:
    """The buckets that rows fall into, at most ``BUCKETS``."""
    return sorted(row.b for row in rows.select(_bucket(key).alias("b")).distinct().collect())


def start_whale_trades(store: TableStore, trades: DataFrame, markets: DataFrame, checkpoint: str,
                       available_now: bool = True, start=whales.DEFAULT_START, end=whales.DEFAULT_END,
                       percentile: float = whales.DEFAULT_PERCENTILE) -> StreamingQuery:
    log_path = f"{store.root}/{LOG}"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        apply_plan_conf(spark)
        if (store.note(WHALE_TRADES) or -1) >= epoch_id:
            return
        rows = batch.where(has_value() & F.col("slug").isNotNull()).select(*_LOG_COLUMNS, _bucket("slug").alias("bucket"))
        # A file for each bucket and micro-batch.
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{log_path}/epoch={epoch_id}")
        buckets = _touched(rows, "slug")
        log = (spark.read.schema(f"{rows.select(*_LOG_COLUMNS).schema.toDDL()}, epoch long, bucket int").parquet(log_path)
               .where(F.col("bucket").isin(buckets) & (F.col("epoch") <= epoch_id)))
        run = store.new_run()
        report = whales.whale_trades(log.select(*_LOG_COLUMNS), markets, start, end, percentile)
        store.write(run, WHALE_TRADES, report, _bucket("market_slug"), [str(b) for b in buckets])
        store.commit(run, {WHALE_TRADES: epoch_id})
        store.tidy()

    return start_batches(trades, handle, checkpoint, available_now)


def _newest_profiles(rows: DataFrame) -> DataFrame:
    return latest_per_group(rows, ["proxy_wallet"], _PROFILE_ORDER, [*_PROFILE_ORDER, "name", "pseudonym"])


def start_whale_positions(store: TableStore, trades: DataFrame, checkpoint: str, available_now: bool = True,
                          start=whales.DEFAULT_START, end=whales.DEFAULT_END) -> StreamingQuery:
    """Keep each wallet's positions and profile; ``current_whale_positions`` judges them."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_plan_conf(batch.sparkSession)
        if (store.note(POSITIONS) or -1) >= epoch_id:
            return
        rows = batch.where(F.col("proxy_wallet").isNotNull())
        buckets = [str(b) for b in _touched(rows, "proxy_wallet")]
        positions, profiles = whales.wallet_positions(rows, start, end), _newest_profiles(rows)
        if store.exists(POSITIONS):
            keys = ["proxy_wallet", "slug", "side", "outcome"]
            positions = (store.read(POSITIONS, buckets).unionByName(positions).groupBy(*keys)
                         .agg(F.sum("trades").alias("trades"), F.sum("volume").cast(positions.schema["volume"].dataType).alias("volume")))
            profiles = _newest_profiles(store.read(PROFILES, buckets).unionByName(profiles))
        run = store.new_run()
        store.write(run, POSITIONS, positions, _bucket("proxy_wallet"), buckets)
        store.write(run, PROFILES, profiles, _bucket("proxy_wallet"), buckets)
        store.commit(run, {POSITIONS: epoch_id})
        store.tidy()

    return start_batches(trades, handle, checkpoint, available_now)


def current_whale_positions(store: TableStore, markets: DataFrame,
                            min_share_percent: float = whales.DEFAULT_MIN_SHARE) -> DataFrame:
    """The report over all trades that have arrived."""
    outsized = whales.outsized_positions(store.read(POSITIONS), markets, min_share_percent)
    return whales.with_profiles(outsized, store.read(PROFILES))


# ---------------------------------------------------------------- jobs over a folder

def stream_whale_trades_job(spark: SparkSession, folder: str) -> DataFrame:
    apply_plan_conf(spark)
    store, markets = TableStore(spark, run_dir(spark, "whale-stream")), read_markets(spark, folder)
    stream = read_stream(spark, folder, "trades", TRADES.schema)
    start_whale_trades(store, stream, markets, f"{store.root}/checkpoint").awaitTermination()
    if not store.exists(WHALE_TRADES):  # no trades at all
        return whales.whale_trades(spark.createDataFrame([], TRADES.schema), markets)
    return store.read(WHALE_TRADES)


def stream_whale_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    apply_plan_conf(spark)
    store, markets = TableStore(spark, run_dir(spark, "whale-stream")), read_markets(spark, folder)
    stream = read_stream(spark, folder, "trades", TRADES.schema)
    start_whale_positions(store, stream, f"{store.root}/checkpoint").awaitTermination()
    if not store.exists(POSITIONS):  # no trades at all
        return whales.whale_positions(spark.createDataFrame([], TRADES.schema), markets)
    return current_whale_positions(store, markets)
