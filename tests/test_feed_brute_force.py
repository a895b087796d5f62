"""Feed unwrapping and trade normalization against a plain-Python reading
of the same pages."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from marketlens.plans import ingest, refresh, whales
from marketlens.plans.store import TableStore
from marketlens.schemas import TRADES
from marketlens.sources import feed
from marketlens.sources.tables import read_feed_pages, read_stored

from .helpers import assert_same_rows, canon

UTC = dt.timezone.utc


def _pages(folder):
    return pq.read_table(f"{folder}/feed_pages.parquet").to_pylist()


def _elements(body):
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    if isinstance(doc, dict):
        doc = doc.get("data")
    return doc if isinstance(doc, list) else []


def _json_value(v):
    """A JSON value with numbers compared by value (1 equals 1.0)."""
    if isinstance(v, dict):
        return tuple(sorted((k, _json_value(x)) for k, x in v.items()))
    if isinstance(v, list):
        return ("[", tuple(_json_value(x) for x in v))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return (type(v).__name__, v)
    return ("num", Decimal(v).normalize())


def test_unwrap_matches_python_json(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = []
    for p in _pages(folder):
        for i, rec in enumerate(_elements(p["body"]) or []):
            want.append((p["page_seq"], i, _json_value(rec)))
    got = [(r.page_seq, r.pos, _json_value(json.loads(r.record, parse_float=Decimal)))
           for r in feed.unwrap_feed_pages_job(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _number(v, scale, digits):
    if v is None:
        return None, False
    if isinstance(v, bool) or not isinstance(v, (int, Decimal, str)):
        return None, True
    try:
        d = Decimal(v.strip()) if isinstance(v, str) else Decimal(v)
        q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None, True
    if abs(q) >= Decimal(10) ** (digits - scale):
        return None, True
    return q, False


def _normalize_trade(rec, fetched_at):
    """The trade value rules, one record at a time."""
    if not isinstance(rec, dict):
        return None
    if any(rec.get(k) is None for k in ("proxyWallet", "transactionHash", "conditionId")):
        return None
    size, bad_size = _number(rec.get("size"), 6, 18)
    price, bad_price = _number(rec.get("price"), 6, 9)
    idx, bad_idx = _number(rec.get("outcomeIndex"), 0, 10)
    if bad_idx is False and idx is not None and not -2**31 <= idx < 2**31:
        bad_idx = True
    if "timestamp" in rec:
        ts = rec["timestamp"]
        if isinstance(ts, bool) or not isinstance(ts, int):
            return None
        trade_time = dt.datetime.fromtimestamp(ts, UTC)
    else:
        ts, trade_time = None, dt.datetime.fromtimestamp(0, UTC)
    if bad_size or bad_price or bad_idx:
        return None
    row = {c: _text(rec.get(f.json_key)) for c, f in ((f.column, f) for f in TRADES.fields)
           if f.kind == "text"}
    row.update(size=size, price=price, timestamp=ts, trade_time=trade_time,
               outcome_index=None if idx is None else int(idx), created_at=fetched_at)
    return tuple(row[c] for c in TRADES.columns)


def test_normalize_trades_matches_python(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = []
    for p in _pages(folder):
        if p["entity"] != "trades":
            continue
        for i, rec in enumerate(_elements(p["body"]) or []):
            row = _normalize_trade(rec, p["fetched_at"])
            if row is not None:
                want.append((p["page_seq"], i) + row)
    got = ingest.normalize_trades_job(spark, folder).collect()
    assert canon(got) == canon(want)


def test_refresh_equals_reports_on_merged_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    store = TableStore(spark, scratch)
    stored = read_stored(spark, folder)
    store.seed({"trades": stored["trades"], "markets": stored["markets"]})
    got = refresh.refresh_whale_reports(store, read_feed_pages(spark, folder)).collect()
    trades, markets = store.read("trades"), store.read("markets")
    wt = whales.whale_trades(trades, markets).collect()
    wp = whales.whale_positions(trades, markets).collect()
    want = [("trades", r.proxy_wallet, r.market_slug, r.side, r.trade_value, r.market_whale_threshold)
            for r in wt]
    want += [("positions", r.proxy_wallet, r.market_slug, r.side, r.user_position_volume,
              r.position_market_share_percent) for r in wp]
    assert_same_rows(got, want, digits=9)
    assert store.read("whale_trades").count() == len(wt)
