import json

import pytest

from pyspark.sql import functions as F

from marketlens.schemas import MARKETS
from marketlens.sources import csv_exports, paged_feed


def _feed(folder, endpoint, n, page=100):
    # Made-up feed records, one JSON file per fetched page offset.
    for offset in range(0, n + page, page):
        recs = [{"id": str(i)} for i in range(offset, min(n, offset + page))]
        body = json.dumps(recs if offset // page % 2 == 0 else {"data": recs})
        with open(f"{folder}/{endpoint}-{offset}.json", "w") as fh:
            fh.write(body)


def test_paged_feed_stops_at_first_short_page(spark, scratch):
    paged_feed.register(spark)
    _feed(scratch, "markets", 250)
    _feed(scratch, "tags", 200)
    for endpoint, sizes in (("markets", [100, 100, 50]), ("tags", [100, 100, 0])):
        pages = (spark.read.format("paged_feed").option("fetcher", "files")
                 .option("folder", scratch).option("endpoint", endpoint)
                 .option("planned_pages", 6).option("partitions", 1).load())
        rows = sorted(pages.collect(), key=lambda r: r.page_seq)
        assert [paged_feed.record_count(r.body) for r in rows] == sizes
        assert [r.page_seq for r in rows] == list(range(len(sizes)))


def test_paged_feed_partitions_cover_the_range(spark, scratch):
    paged_feed.register(spark)
    _feed(scratch, "markets", 1000)
    pages = (spark.read.format("paged_feed").option("fetcher", "files").option("folder", scratch)
             .option("endpoint", "markets").option("planned_pages", 10).option("partitions", 3).load())
    got = sorted(r.page_seq for r in pages.select("page_seq").collect())
    assert got == list(range(11))  # ten full pages and the empty one that ends the feed
    records = pages.select(F.explode(F.coalesce(
        F.try_variant_get(F.parse_json("body"), "$", "array<variant>"),
        F.try_variant_get(F.parse_json("body"), "$.data", "array<variant>"))).alias("r"))
    assert records.count() == 1000


def test_read_market_csv_files(spark, scratch):
    header = ",".join(["id", "market_id", "question", "description", "active", "+", "volume_num",
                       "created_at", "updated_at"])
    # Made-up market export with a quoted multi-line description.
    body = ",".join(["", "m1", "Will it rain?", '"Line one\nsays ""hi"""', "true", "false",
                     "12.5", "2025-01-01 02:00:00", ""])
    bad = ",".join(["", "m2", "Q", "d", "maybe", "false", "1", "2025-01-01 02:00:00", ""])
    short, long, cut = "x,m3,Q", f"{body},more", ',m5,"Q'
    with open(f"{scratch}/markets.csv", "w") as fh:
        fh.write("\n".join([header, body, bad, short, long, cut]) + "\n")
    load = csv_exports.read_csv_files(spark, f"{scratch}/markets.csv", MARKETS,
                                      csv_exports.MARKET_EXPORT_ALIASES)
    rows = load.rows.collect()
    assert len(rows) == 1 and load.rejects.count() == 4
    r = rows[0]
    assert r.description == 'Line one\nsays "hi"' and r.active is True and r.neg_risk is False
    assert str(r.created_at) == "2025-01-01 00:00:00" and r.updated_at is None


def test_a_feed_is_read_to_its_end_past_bad_pages(spark, scratch):
    # Made-up pages of two records; one in the middle is broken.
    paged_feed.register(spark)
    for page in range(9):
        body = "[1, 2" if page == 3 else "[1]" if page == 8 else "[1, 2]"
        with open(f"{scratch}/trades-{2 * page}.json", "w") as f:
            f.write(body)

    def read(planned):
        return (spark.read.format("paged_feed").option("fetcher", "files").option("folder", scratch).option("endpoint", "trades")
                .option("limit", 2).option("planned_pages", planned).option("partitions", 2).load())

    for planned in (4, 9, 30):
        assert {r.page_seq for r in read(planned).collect()} >= set(range(9))
    with open(f"{scratch}/trades-24.json", "w") as f:
        f.write("[1, 2]")
    with open(f"{scratch}/trades-16.json", "w") as f:
        f.write("[1, 2]")
    with pytest.raises(Exception, match="No such file"):
        read(4).collect()
