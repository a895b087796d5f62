"""Reports on results, prices, families and sentiment against plain-Python readings."""

import json
import re
from collections import defaultdict

import pytest

from marketlens.plans import network, sentiment
from marketlens.sources.tables import read_table

from .helpers import assert_same_rows

SETS = pytest.mark.parametrize("sf", ["sf0.01", "odd"])


@pytest.fixture()
def tables(spark, data_root, sf):
    folder, kept = f"{data_root}/{sf}", {}

    def table(name):
        if name not in kept:
            kept[name] = read_table(spark, folder, name).collect()
        return kept[name]

    table.folder = folder
    return table


def payouts(tables):
    final = {}
    for n in sorted((n for n in tables("resolution_notices") if n.status == "settled" and n.payouts
                     and None not in n.payouts and min(n.payouts) >= 0 and sum(n.payouts) > 0),
                    key=lambda n: (n.noticed_at, n.notice_id)):
        final[n.condition_id] = n
    return final


def share(final, trade):
    won = final[trade.condition_id].payouts
    return won[trade.outcome_index] / sum(won) if 0 <= trade.outcome_index < len(won) else 0.0


def trade_order(t):
    return t.trade_time, t.transaction_hash is not None, t.transaction_hash, t.price


@SETS
def test_event_families(spark, tables):
    events = tables("market_events")
    family = {e.id: e.id for e in events}

    def join(a, b):
        if a in family and b in family and family[a] != family[b]:
            old, new = sorted((family[a], family[b]), reverse=True)
            family.update({e: new for e, f in family.items() if f == old})

    by_slug, by_market, latest = defaultdict(set), defaultdict(set), {}
    for e in sorted(events, key=lambda e: e.created_at):
        by_slug[e.slug].add(e.id)
        latest[e.id] = e.volume or 0
    for x in tables("event_markets"):
        if x.event_id in family:
            by_market[x.market_id].add(x.event_id)
    for e in events:
        join(e.id, e.parent_event)
        try:
            below = json.loads(e.sub_events or "null")
        except ValueError:
            below = None
        for slug in below if isinstance(below, list) else ():
            for other in by_slug.get(slug, ()) if isinstance(slug, str) else ():
                join(e.id, other)
    for own in by_market.values():
        for other in own:
            join(min(own), other)
    traded = {t.condition_id for t in tables("trades")} - {None}
    known = {m.market_id for m in tables("markets") if m.condition_id in traded}
    want = []
    for f in set(family.values()):
        own = {e for e, g in family.items() if g == f}
        markets = {m for m, es in by_market.items() if es & own}
        want.append((f, len(own), len(markets), len(markets - known), sum(latest[e] for e in own)))
    assert_same_rows(network.event_families_job(spark, tables.folder).collect(), want)


@SETS
def test_sentiment(spark, tables):
    link, word = re.compile(r"https://markets\.test/m/([a-z0-9-]+)"), re.compile(r"[^\W_]+")
    weights, outcomes, want = {t.term: t.weight for t in tables("sentiment_terms")}, defaultdict(set), defaultdict(list)
    for m in tables("markets"):
        if m.market_slug and m.outcomes:
            outcomes[m.market_slug].update(json.loads(m.outcomes))
    for p in tables("social_posts"):
        said = word.findall(link.sub(" ", p.text).lower())
        score = sum(weights.get(w, 0) for w in said)
        for slug in {p.market_slug} if p.market_slug is not None else set(link.findall(p.text)):
            for outcome in outcomes.get(slug, ()):
                label = word.findall(outcome.lower())
                if any(said[i:i + len(label)] == label for i in range(len(said))):
                    want[slug, outcome].append(score)
    want = [(*k, len(v), sum(s > 0 for s in v), sum(s < 0 for s in v), sum(v) / len(v)) for k, v in want.items()]
    assert want
    assert_same_rows(sentiment.market_sentiment_job(spark, tables.folder).collect(), want)
