import csv
import datetime as dt
import io
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marketlens.operators.fold import keyed_merge
from marketlens.plans import backfill
from marketlens.schemas import MARKETS, TRADES
from marketlens.sources import csv_exports as C
from marketlens.sources.tables import read_csv_exports, read_table

from .helpers import canon

OFFSET = dt.timedelta(hours=2)


def _expected(folder, kind, entity, aliases):
    """Brute force: Python's csv module, header mapping and type rules."""
    table = pq.read_table(f"{folder}/csv_exports.parquet").to_pandas()
    out = []
    for _, r in table[table.kind == kind].iterrows():
        recs = list(csv.reader(io.StringIO(r.content, newline="")))
        header = [aliases.get(h, h) for h in recs[0]]
        for line, rec in enumerate(recs[1:], start=1):
            if len(rec) != len(header):
                continue
            raw = dict(zip(header, rec))
            row = [r.export_id, line]
            for f in entity.fields:
                s = raw.get(f.column, "")
                t = f.dtype.simpleString()
                if s == "":
                    row.append(None)
                elif t == "timestamp":
                    row.append(dt.datetime.fromisoformat(s) - OFFSET)
                elif t == "boolean":
                    row.append(s == "true")
                elif t.startswith("decimal"):
                    row.append(Decimal(s))
                elif t in ("int", "bigint"):
                    row.append(int(s))
                else:
                    row.append(s)
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_trade_exports_match_python_csv(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    got = backfill.load_trade_exports_job(spark, folder).collect()
    assert canon(got) == canon(_expected(folder, "trades", TRADES, {}))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_market_exports_match_python_csv(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    got = backfill.load_market_exports_job(spark, folder).collect()
    assert canon(got) == canon(_expected(folder, "markets", MARKETS, C.MARKET_EXPORT_ALIASES))


def test_blocks_of_lines_give_the_same_records(spark, data_root, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_LINES", 7)
    folder = f"{data_root}/sf0.01"
    got = backfill.load_market_exports_job(spark, folder).collect()
    assert canon(got) == canon(_expected(folder, "markets", MARKETS, C.MARKET_EXPORT_ALIASES))


def test_one_large_file_is_shared_by_tasks(spark, scratch):
    # Made-up trades whose titles run over several lines.
    header = ["proxy_wallet", "title", "size"]
    rows = [[f"w{i}", "\n".join(f'line {j}, "{i}"' for j in range(i % 5)), str(i)] for i in range(3000)]
    with open(f"{scratch}/trades.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert spark.read.text(f"{scratch}/trades.csv").rdd.getNumPartitions() > 5
        load = C.read_csv_files(spark, f"{scratch}/trades.csv", TRADES)
        found = load.rows.orderBy("line").collect()
        assert [[r.proxy_wallet, r.title or "", str(int(r.size))] for r in found] == rows
        assert [r.line for r in found] == list(range(1, 3001)) and load.rejects.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_cut_off_and_bad_records(spark):
    # Made-up export: a multi-line quoted field, a short record, a bad number
    # and a last record cut off inside an open quote.
    header = ",".join(f'"{c}"' for c in TRADES.columns)
    good = ["w1", "t1", "c1", "BUY", "1", "2.5", "0.5", "100", "2025-01-01 02:00:00",
            '"Line one\nline ""two"", done"', "s", "", "", "Yes", "0", "", "", "", "", "",
            "2025-01-01 02:00:10"]
    bad_num = list(good)
    bad_num[5] = "n/a"
    content = "\n".join([header, ",".join(good), "w2,t2,c2", ",".join(bad_num),
                         ",".join(good[:9]) + ',"cut off']) + "\n"
    exports = spark.createDataFrame([(1, "trades", dt.datetime(2025, 1, 2), content)],
                                    "export_id long, kind string, exported_at timestamp, content string")
    load = C.load_trade_exports(exports)
    rows = load.rows.collect()
    rejects = sorted((r.line, r.reason) for r in load.rejects.collect())
    assert rejects == [(2, "field_count"), (3, "bad_value"), (4, "open_quote")]
    assert len(rows) == 1 and rows[0].title == 'Line one\nline "two", done'
    assert rows[0].trade_time == dt.datetime(2025, 1, 1, 0, 0)
    assert rows[0].size == Decimal("2.5") and rows[0].outcome == "Yes" and rows[0].icon is None


def test_merge_trade_exports_matches_fold(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored = read_table(spark, folder, "trades")
    load = C.load_trade_exports(read_csv_exports(spark, folder))
    merged = backfill.merge_trade_exports(stored, load).collect()
    # Every export key already stored keeps one row; new keys are added.
    keys = {tuple(getattr(r, c) for c in TRADES.key) for r in stored.collect()
            if all(getattr(r, c) is not None for c in TRADES.key)}
    new = {tuple(getattr(r, c) for c in TRADES.key) for r in load.rows.collect()} - keys
    assert len(merged) == stored.count() + len(new)
    again = keyed_merge(spark.createDataFrame(merged, TRADES.schema),
                        backfill.as_versions(load.rows, TRADES), TRADES).collect()
    assert canon(again) == canon(merged)
