from collections import defaultdict
from decimal import Decimal

from marketlens.plans import network, signals, whales
from marketlens.sources.tables import read_markets, read_table, read_trades

from .helpers import canon


def test_slug_network_matches_union_find(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trades, markets, events, listed = (read_table(spark, folder, t) for t in ("trades", "markets", "market_events", "event_markets"))
    got = {r.slug: r for r in network.slug_network(trades, markets, events, listed).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    counts = defaultdict(int)
    slugs, event_slugs = defaultdict(set), defaultdict(set)
    for r in markets.where("market_slug is not null").collect():
        slugs[r.market_id].add(r.market_slug)
        counts[r.market_slug] += 0
        find(("m", r.market_slug))
    for r in events.where("slug is not null").collect():
        event_slugs[r.id].add(r.slug)
    for r in listed.collect():
        for slug in slugs[r.market_id]:
            for event in event_slugs[r.event_id]:
                parent[find(("m", slug))] = find(("e", event))
    for r in trades.select("event_slug", "slug").collect():
        if r.event_slug is None or r.slug is None:
            continue
        counts[r.slug] += 1
        a, b = find(("m", r.slug)), find(("e", r.event_slug))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    assert set(got) == set(counts)
    for slug, row in got.items():
        comp = members[find(("m", slug))]
        markets = {n for k, n in comp if k == "m"}
        assert row.network_id == min(markets)
        assert row.network_markets == len(markets)
        assert row.network_events == sum(1 for k, _ in comp if k == "e")
        assert row.trades == counts[slug]


def test_market_order_flow_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trades, markets = read_trades(spark, folder), read_markets(spark, folder)
    got = {(r.market_slug, r.outcome): (r.buy_value, r.sell_value, r.trades)
           for r in signals.market_order_flow(trades, markets).collect()}
    slugs = {r.market_slug for r in markets.collect() if r.market_slug is not None}
    want = defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for r in trades.collect():
        if r.slug in slugs and r.size is not None and r.price is not None:
            w = want[(r.slug, r.outcome)]
            v = r.size * r.price
            if r.side == "BUY":
                w[0] += v
            elif r.side == "SELL":
                w[1] += v
            w[2] += 1
    assert {k: tuple(v) for k, v in want.items()} == got


def test_arbitrage_gaps_brute_force(spark, data_root):
    import json
    folder = f"{data_root}/sf0.01"
    trades, markets = read_trades(spark, folder), read_markets(spark, folder)
    got = canon(signals.arbitrage_gaps(trades, markets).select(
        "market_slug", "hour", "price_0", "price_1").collect())
    binary = set()
    for m in markets.collect():
        try:
            outs = json.loads(m.outcomes) if m.outcomes else None
        except ValueError:
            outs = None
        if m.market_slug is not None and isinstance(outs, list) and len(outs) == 2:
            binary.add(m.market_slug)
    last = {}
    for r in trades.collect():
        if r.slug not in binary or r.price is None or r.outcome_index not in (0, 1) or r.timestamp is None:
            continue
        hour = r.trade_time.replace(minute=0, second=0, microsecond=0)
        key = (r.slug, hour, r.outcome_index)
        order = (r.trade_time, r.transaction_hash or "")
        if key not in last or order > last[key][0]:
            last[key] = (order, r.price)
    want = []
    for (slug, hour, i), (_, p) in last.items():
        if i == 0 and (slug, hour, 1) in last:
            p1 = last[(slug, hour, 1)][1]
            if abs(float(p + p1 - 1)) > signals.ARBITRAGE_TOLERANCE:
                want.append((slug, hour, p, p1))
    assert got == canon(want)


def test_insider_flags_are_outsized_long_shot_buys(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trades, markets = read_trades(spark, folder), read_markets(spark, folder)
    rows = signals.insider_trading_detection(trades, markets).collect()
    thresholds = {r.slug: r.threshold for r in whales.market_whale_thresholds(trades).collect()}
    assert rows
    for r in rows:
        assert r.price <= Decimal("0.30") and float(r.trade_value) > thresholds[r.market_slug]
        assert (r.late or r.new_wallet) and r.score == 1 + int(r.late) + int(r.new_wallet)
