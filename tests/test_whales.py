import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marketlens.plans import whales
from marketlens.schemas import MARKETS, TRADES
from marketlens.sources.tables import read_markets, read_trades

from .helpers import assert_same_rows, duck

UTC = dt.timezone.utc


def _percentile(values, p):
    values, rank = sorted(values), p * (len(values) - 1)
    low = math.floor(rank)
    high = min(low + 1, len(values) - 1)
    return values[low] + (rank - low) * (values[high] - values[low])


def _valued(spark, folder):
    """Stored trades with size and price, and markets by slug, as plain rows."""
    trades = [r for r in read_trades(spark, folder).collect() if r.size is not None and r.price is not None]
    markets = defaultdict(list)
    for m in read_markets(spark, folder).collect():
        markets[m.market_slug].append(m)
    return trades, markets


def _reported(trades):
    start, end = (t.replace(tzinfo=None) for t in (whales.DEFAULT_START, whales.DEFAULT_END))
    return [t for t in trades if start <= t.trade_time <= end]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_whale_trades_match_plain_reading(spark, data_root, sf):
    trades, markets = _valued(spark, f"{data_root}/{sf}")
    values = defaultdict(list)
    for t in trades:
        values[t.slug].append(float(t.size * t.price))
    bar = {slug: _percentile(v, 0.9) for slug, v in values.items() if slug is not None}
    want = [(t.trade_time, t.proxy_wallet, t.side, t.size * t.price, bar[t.slug], m.question, t.slug)
            for t in _reported(trades) if t.slug is not None and float(t.size * t.price) > bar[t.slug]
            for m in markets[t.slug]]
    got = whales.whale_trades_job(spark, f"{data_root}/{sf}").collect()
    assert_same_rows(got, want)
    times = [r.trade_time for r in got]
    assert times == sorted(times, reverse=True)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, percent", [(whales.whale_positions_job, 1), (whales.whale_positions_documented_job, 10)])
def test_whale_positions_match_plain_reading(spark, data_root, sf, job, percent):
    trades, markets = _valued(spark, f"{data_root}/{sf}")
    volumes = Counter()
    for t in _reported(trades):
        volumes[t.proxy_wallet, t.slug, t.side, t.outcome] += t.size * t.price
    got = job(spark, f"{data_root}/{sf}").collect()
    want = Counter((wallet, m.question, slug, side, outcome, volume.normalize())
                   for (wallet, slug, side, outcome), volume in volumes.items() if wallet is not None and slug is not None
                   for m in markets[slug] if (m.volume_num or 0) > 0 and 100 * volume > percent * m.volume_num)
    assert Counter((r.proxy_wallet, r.market_name, r.market_slug, r.side, r.outcome, r.user_position_volume.normalize())
                   for r in got) == want
    for r in got:
        assert r.position_market_share_percent == pytest.approx(100 * float(r.user_position_volume / r.total_market_volume))
    keys = [(r.position_market_share_percent, r.user_position_volume) for r in got]
    assert keys == sorted(keys, reverse=True)


def test_watchlist_sums_up_both_reports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values, shares = defaultdict(list), defaultdict(list)
    for r in whales.whale_trades_job(spark, folder).collect():
        values[r.proxy_wallet].append(r.trade_value)
    for r in whales.whale_positions_job(spark, folder).collect():
        shares[r.proxy_wallet].append(r.position_market_share_percent)
    want = [(w, len(values[w]), len(shares[w]), max(values[w], default=None), max(shares[w], default=None))
            for w in {*values, *shares} - {None}]
    assert_same_rows(whales.whale_wallet_watchlist_job(spark, folder).collect(), want)


def _trade(wallet, slug, size, price, t, side="BUY", outcome="Yes", name=None, pseudonym=None,
           tx=None, cond="c1"):
    row = {c: None for c in TRADES.columns}
    row.update(proxy_wallet=wallet, slug=slug, size=Decimal(str(size)), price=Decimal(str(price)),
               trade_time=t, created_at=t, side=side, outcome=outcome, name=name,
               pseudonym=pseudonym, transaction_hash=tx or f"tx-{wallet}-{size}-{t}",
               condition_id=cond)
    return row


def _market(slug, question, volume):
    row = {c: None for c in MARKETS.columns}
    row.update(market_id=slug, market_slug=slug, question=question,
               volume_num=None if volume is None else Decimal(str(volume)),
               created_at=dt.datetime(2025, 1, 1, tzinfo=UTC),
               updated_at=dt.datetime(2025, 1, 1, tzinfo=UTC))
    return row


def _df(spark, entity, rows):
    return spark.createDataFrame([tuple(r[c] for c in entity.columns) for r in rows], entity.schema)


T0 = dt.datetime(2025, 11, 10, tzinfo=UTC)


def test_threshold_interpolates(spark):
    rows = [_trade("w", "ten", v, 1, T0) for v in range(1, 11)]
    rows += [_trade("w", "eleven", v, 1, T0) for v in range(1, 12)]
    rows += [_trade("w", "one", 5, 1, T0), _trade("w", "flat", 3, 1, T0), _trade("w", "flat", 3, 1, T0)]
    got = {r.slug: (r.trades, r.threshold) for r in whales.market_whale_thresholds(
        _df(spark, TRADES, rows)).collect()}
    assert got["ten"][0] == 10 and abs(got["ten"][1] - 9.1) < 1e-12
    assert got["eleven"] == (11, 10.0)
    assert got["one"] == (1, 5.0) and got["flat"] == (2, 3.0)


def test_whale_trades_edges(spark):
    # Values 1..10 in one market; only the 10 is a whale. Values 1..5 only
    # in range elsewhere: the all-history threshold (9.1) still applies.
    rows = [_trade("w", "ten", v, 1, T0) for v in range(1, 11)]
    out_of_range = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows += [_trade("w", "late", v, 1, T0 if v <= 5 else out_of_range) for v in range(1, 11)]
    rows += [_trade("w", "orphan", v, 1, T0) for v in range(1, 11)]
    rows += [_trade("w", "twice", v, 1, T0) for v in range(1, 11)]
    markets = [_market("ten", "Ten?", 100), _market("late", "Late?", 100),
               _market("twice", "Twice A?", 100), _market("twice", "Twice B?", 100)]
    got = whales.whale_trades(_df(spark, TRADES, rows), _df(spark, MARKETS, markets)).collect()
    by_slug = sorted((r.market_slug, r.market_name, float(r.trade_value)) for r in got)
    assert by_slug == [("ten", "Ten?", 10.0), ("twice", "Twice A?", 10.0), ("twice", "Twice B?", 10.0)]


def test_whale_trades_range_is_inclusive(spark):
    start, end, second = whales.DEFAULT_START, whales.DEFAULT_END, dt.timedelta(seconds=1)
    rows = [_trade("w", "m", 1, 1, start) for _ in range(96)]
    rows += [_trade(w, "m", 50, 1, t) for w, t in
             (("first", start), ("last", end), ("early", start - second), ("late", end + second))]
    got = whales.whale_trades(_df(spark, TRADES, rows), _df(spark, MARKETS, [_market("m", "M?", 1)])).collect()
    assert [r.proxy_wallet for r in got] == ["last", "first"]


def test_whale_positions_by_share(spark):
    t = dt.datetime(2025, 11, 15, tzinfo=UTC)
    # Made-up wallets and amounts: shares of 44, 12 and 3 percent, and one below a percent.
    rows = [_trade("w1", "harbour", 550, 0.8, t, "BUY", "Yes", "Ines", "tide"),
            _trade("w2", "harbour", 400, 0.3, t, "SELL", "No", "Omar", "dune"),
            _trade("w1", "glacier", 1000, 0.21, t, "BUY", "No", "Ines", "tide"),
            _trade("w2", "glacier", 10, 0.5, t, "BUY", "Yes", "Omar", "dune")]
    trades, markets = _df(spark, TRADES, rows), _df(spark, MARKETS, [_market("harbour", "H?", 1000), _market("glacier", "G?", 7000)])
    at = {p: [(r.proxy_wallet, r.name, r.pseudonym, r.side, round(r.position_market_share_percent, 9))
              for r in whales.whale_positions(trades, markets, min_share_percent=float(p)).collect()] for p in (1, 10)}
    assert at[1] == [("w1", "Ines", "tide", "BUY", 44.0), ("w2", "Omar", "dune", "SELL", 12.0), ("w1", "Ines", "tide", "BUY", 3.0)]
    assert at[10] == at[1][:2]


def test_share_boundary_is_exact(spark):
    t = dt.datetime(2025, 11, 15, tzinfo=UTC)
    rows = [_trade("a", "big", "10000.4", 1, t), _trade("b", "small", 7, 1, t),
            _trade("c", "zero", 5, 1, t), _trade("d", "neg", 5, 1, t), _trade("e", "nul", 5, 1, t)]
    markets = [_market("big", "Big", 1000000), _market("small", "Small", 100),
               _market("zero", "Z", 0), _market("neg", "N", -5), _market("nul", "U", None)]
    tdf, mdf = _df(spark, TRADES, rows), _df(spark, MARKETS, markets)
    at1 = {r.proxy_wallet for r in whales.whale_positions(tdf, mdf, min_share_percent=1.0).collect()}
    at7 = {r.proxy_wallet for r in whales.whale_positions(tdf, mdf, min_share_percent=7.0).collect()}
    assert at1 == {"a", "b"}
    assert "b" not in at7


def test_latest_profile_rules(spark):
    late = dt.datetime(2025, 12, 20, tzinfo=UTC)
    rows = [_trade("w", "m", 1, 1, T0, name="old", pseudonym="p-old", tx="0xa"),
            _trade("w", "m", 1, 1, late, name=None, pseudonym="p-new", tx="0xb"),
            _trade("v", "m", 1, 1, T0, name="low", tx="0x1"),
            _trade("v", "m", 1, 1, T0, name="high", tx="0x2"),
            _trade("u", "m", 1, 1, T0, name="hash", tx="0x9"),
            _trade("u", "m", 1, 1, T0, name="nullhash", tx=None)]
    rows[-1]["transaction_hash"] = None
    got = {r.proxy_wallet: r for r in whales.latest_wallet_profiles(_df(spark, TRADES, rows)).collect()}
    assert got["w"].name is None and got["w"].pseudonym == "p-new" and got["w"].trades == 2
    assert got["v"].name == "high"
    assert got["u"].name == "nullhash"


def test_approx_thresholds_within_rank_error(spark, data_root):
    trades = read_trades(spark, f"{data_root}/sf0.01")
    approx = {r.slug: (r.trades, r.threshold) for r in whales.approx_market_thresholds(trades).collect()}
    values = (trades.where(F.col("size").isNotNull() & F.col("price").isNotNull() & F.col("slug").isNotNull())
              .select("slug", (F.col("size") * F.col("price")).cast("double").alias("v")).collect())
    by_slug = {}
    for r in values:
        by_slug.setdefault(r.slug, []).append(r.v)
    for slug, vs in by_slug.items():
        vs.sort()
        n = len(vs)
        r = 0.9 * (n - 1)
        lo, hi = vs[max(0, math.floor(r - 0.01 * n))], vs[min(n - 1, math.ceil(r + 0.01 * n))]
        assert approx[slug][0] == n
        assert lo <= approx[slug][1] <= hi


def test_approx_traders_close_to_exact(spark, data_root):
    trades = read_trades(spark, f"{data_root}/sf0.01")
    got = {r.slug: r.traders for r in whales.approx_market_traders(trades).collect()}
    exact = {r.slug: r.n for r in trades.where("slug is not null").groupBy("slug")
             .agg(F.countDistinct("proxy_wallet").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_markets_join_is_exact_text(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = whales.trades_with_market_names(read_trades(spark, folder), read_markets(spark, folder)).count()
    con = duck(folder, ["trades", "markets"])
    want = con.execute("SELECT count(*) FROM trades t JOIN markets m ON t.slug = m.market_slug").fetchone()[0]
    assert got == want


def test_approx_whale_trades_core_and_grey_zone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trades, markets = read_trades(spark, folder), read_markets(spark, folder)
    approx = whales.approx_whale_trades(trades, markets).collect()
    exact = whales.whale_trades(trades, markets).collect()
    values = {}
    for r in trades.where("size is not null and price is not null and slug is not null").collect():
        values.setdefault(r.slug, []).append(float(r.size * r.price))
    bounds = {}
    for slug, vs in values.items():
        vs.sort()
        n = len(vs)
        r = 0.9 * (n - 1)
        bounds[slug] = (vs[max(0, math.floor(r - 0.01 * n))], vs[min(n - 1, math.ceil(r + 0.01 * n))])
    got = {(r.trade_time, r.proxy_wallet, r.trade_value, r.market_name) for r in approx}
    for r in exact:
        if float(r.trade_value) > bounds[r.market_slug][1]:
            assert (r.trade_time, r.proxy_wallet, r.trade_value, r.market_name) in got
    for r in approx:
        assert float(r.trade_value) > bounds[r.market_slug][0]
    per_market = {}
    for r in approx:
        per_market.setdefault(r.market_slug, set()).add(r.market_whale_threshold)
    assert all(len(v) == 1 for v in per_market.values())
