import random

from pyspark.sql import functions as F

from marketlens.plans import ingest, whales
from marketlens.plans.store import TableStore
from marketlens.schemas import ENTITIES, TRADES
from marketlens.sources.tables import read_feed_pages, read_markets, read_stored, read_trades
from marketlens.streaming import ingest as stream_ingest
from marketlens.streaming import replay
from marketlens.streaming import whales as stream_whales

from .helpers import assert_same_rows, canon


def _land(df, landing, name, chunks):
    """Append ``df`` to ``<landing>/<name>.parquet`` in several files."""
    for part in chunks:
        df.where(part).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def _seeded(spark, folder, root, names):
    store = TableStore(spark, root)
    stored = read_stored(spark, folder)
    store.seed({n: stored[n] for n in names})
    return store


def test_stream_ingest_equals_batch_across_restart(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    pages = read_feed_pages(spark, folder)
    landing = f"{scratch}/landing"
    seqs = sorted(r.page_seq for r in pages.select("page_seq").collect())
    cut = seqs[len(seqs) // 2]
    _land(pages, landing, "feed_pages", [F.col("page_seq") < cut])

    names = ["trades", "markets", "market_events", "tags"]
    entities = [ENTITIES[n] for n in names]
    store = _seeded(spark, folder, f"{scratch}/stream", names)
    ckpt = f"{scratch}/ckpt"
    stream = stream_ingest.read_page_stream(spark, landing, max_files_per_trigger=1)
    stream_ingest.start_ingest(store, stream, entities, ckpt).awaitTermination()
    # Stop, land the rest, restart from the same checkpoint.
    _land(pages, landing, "feed_pages", [(F.col("page_seq") >= cut) & (F.col("page_seq") < cut + 3),
                                         F.col("page_seq") >= cut + 3])
    stream = stream_ingest.read_page_stream(spark, landing, max_files_per_trigger=1)
    stream_ingest.start_ingest(store, stream, entities, ckpt).awaitTermination()

    batch_store = _seeded(spark, folder, f"{scratch}/batch", names)
    ingest.ingest_pages(batch_store, pages)
    for n in names:
        assert canon(store.read(n).collect()) == canon(batch_store.read(n).collect()), n


def test_stream_counts_equal_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    pages = read_feed_pages(spark, folder)
    landing = f"{scratch}/landing"
    _land(pages, landing, "feed_pages", [F.col("page_seq") % 3 == i for i in range(3)])
    store = TableStore(spark, f"{scratch}/store")
    stream = stream_ingest.read_page_stream(spark, landing, max_files_per_trigger=1)
    stream_ingest.start_ingest_counts(store, stream, f"{scratch}/ckpt").awaitTermination()
    got = store.read(stream_ingest.COUNT_TOTALS).collect()
    want = stream_ingest.batch_counts(pages).collect()
    assert canon(got) == canon(want)
    # A restart with nothing new leaves the totals alone.
    stream = stream_ingest.read_page_stream(spark, landing, max_files_per_trigger=1)
    stream_ingest.start_ingest_counts(store, stream, f"{scratch}/ckpt").awaitTermination()
    assert canon(store.read(stream_ingest.COUNT_TOTALS).collect()) == canon(want)


def test_stream_replay_corrections_equal_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    pages = read_feed_pages(spark, folder)
    landing = f"{scratch}/landing"
    _land(pages, landing, "feed_pages", [F.col("page_seq") % 2 == 0, F.col("page_seq") % 2 == 1])
    for _ in range(2):  # a restart with nothing new changes nothing
        stream = stream_ingest.read_page_stream(spark, landing, max_files_per_trigger=1)
        replay.start_record_versions(scratch, stream, f"{scratch}/ckpt").awaitTermination()
    got = replay.corrections(read_trades(spark, folder), replay.current_versions(spark, scratch)).collect()
    want = replay.corrections(read_trades(spark, folder), replay.record_versions(pages)).collect()
    assert canon(got) == canon(want)
    assert any(r.changed for r in got) and all(r.versions >= 2 for r in got)


def test_stream_whale_reports_equal_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    trades = read_trades(spark, folder)
    markets = read_markets(spark, folder)
    landing = f"{scratch}/landing"
    buckets = list(range(4))
    random.Random(7).shuffle(buckets)
    shuffled = trades.withColumn("_b", F.abs(F.hash("transaction_hash", "proxy_wallet")) % 4)
    for b in buckets:
        shuffled.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(
            f"{landing}/trades.parquet")
    store = TableStore(spark, f"{scratch}/store")
    for start in (lambda s: stream_whales.start_whale_trades(store, s, markets, f"{scratch}/ckpt-trades"),
                  lambda s: stream_whales.start_whale_positions(store, s, f"{scratch}/ckpt-positions")):
        start(stream_ingest.read_stream(spark, landing, "trades", TRADES.schema, max_files_per_trigger=1)).awaitTermination()
    assert_same_rows(store.read(stream_whales.WHALE_TRADES).select(*whales.WHALE_TRADE_COLUMNS).collect(),
                     whales.whale_trades(trades, markets).collect())
    assert_same_rows(stream_whales.current_whale_positions(store, markets).collect(),
                     whales.whale_positions(trades, markets).collect(), digits=9)


def test_a_small_batch_touches_only_its_buckets(spark, data_root, scratch):
    trades, markets = read_trades(spark, f"{data_root}/sf0.001"), read_markets(spark, f"{data_root}/sf0.001")
    slug = trades.where("slug is not null and size is not null and price is not null").groupBy("slug").count().orderBy("count").first().slug
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    runs = []
    for part in (F.col("slug") != slug, F.col("slug") == slug):
        _land(trades, landing, "trades", [part])
        stream = stream_ingest.read_stream(spark, landing, "trades", TRADES.schema)
        stream_whales.start_whale_trades(store, stream, markets, f"{scratch}/ckpt").awaitTermination()
        runs.append(store._state()[1]["tables"][stream_whales.WHALE_TRADES]["parts"])
    changed = {part for part in runs[1] if runs[1][part] != runs[0].get(part, "new")}
    bucket = str(trades.where(F.col("slug") == slug).select(stream_whales._bucket("slug")).first()[0])
    assert changed <= {bucket} and len(runs[0]) > 10
