import re
from collections import defaultdict
from datetime import timedelta

import pytest

from marketlens.plans import wallets
from marketlens.sources.tables import read_table, read_trades

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def histories(rows, key):
    """Trades of known price and time by ``key``, in order."""
    found = defaultdict(list)
    for r in rows:
        if r.price is not None and r.timestamp is not None:
            found[key(r)].append((r.trade_time, r.transaction_hash or "", r.price))
    return {k: sorted(v) for k, v in found.items()}


def plain_pairs(rows):
    bought, markets, met = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        if r.side == "BUY" and None not in (r.proxy_wallet, r.condition_id, r.outcome_index, r.timestamp):
            bought[r.condition_id, r.outcome_index].add((r.trade_time, r.proxy_wallet))
            markets[r.proxy_wallet].add(r.condition_id)
    for (market, _), trades in bought.items():
        trades = sorted(trades)
        for i, (time, wallet) in enumerate(trades):
            for later, other in trades[i + 1:]:
                if later - time > timedelta(seconds=60):
                    break
                if other != wallet:
                    met[min(wallet, other), max(wallet, other)].add(market)
    return {(a, b, len(m), len(markets[a]), len(markets[b])) for (a, b), m in met.items() if len(m) > 1}


def test_wallets_that_buy_together(spark, folder):
    trades = read_trades(spark, folder)
    got = wallets.synchronized_wallets(trades).collect()
    assert {tuple(r) for r in got} == plain_pairs(trades.collect()) and len({tuple(r) for r in got}) == len(got)


def test_wallets_a_minute_apart(spark):
    # Made-up purchases: seconds after noon by market and wallet.
    times = {"m1": {"a": [0], "b": [60], "c": [121]}, "m2": {"a": [59.9, 300], "b": [0], "c": [361]}, "m3": {"b": [10], "c": [10.5], "a": [71]},
             "m4": {"b": [5, 200], "c": [259]}}
    rows = [(w, m, 0, "BUY", 1, "2024-01-01 12:00:00", float(t)) for m, by in times.items() for w, some in by.items() for t in some]
    trades = spark.createDataFrame(rows, "proxy_wallet string, condition_id string, outcome_index int, side string, "
                                         "timestamp long, day string, s double")
    trades = trades.selectExpr("*", "timestamp_micros(unix_micros(timestamp(day)) + bigint(s * 1000000)) as trade_time")
    got = {tuple(r) for r in wallets.synchronized_wallets(trades).collect()}
    assert got == plain_pairs(trades.collect()) == {("a", "b", 2, 3, 4), ("b", "c", 2, 4, 4)}
    assert wallets.synchronized_wallets(trades.where("false")).count() == 0


def test_crowded_minutes_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(wallets, "MEETINGS_PER_TASK", 1000, raising=False)

    def together(n):  # made-up purchases: n wallets buy in two markets at once
        trades = spark.range(2 * n).selectExpr(
            f"concat('w', id % {n}) as proxy_wallet", f"concat('m', id div {n}) as condition_id", "0 as outcome_index",
            "'BUY' as side", "1L as timestamp", "timestamp'2024-01-01 12:00:00' as trade_time")
        pairs = wallets.synchronized_wallets(trades)
        assert pairs.count() == n * (n - 1) // 2
        return pairs.rdd.getNumPartitions()

    assert together(100) >= together(10) + 20
