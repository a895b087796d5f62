import json

from pyspark.sql import functions as F

from marketlens.sources import paged_feed
from marketlens.sources.paged_feed import PagedFeedPoller
from marketlens.sources.tables import read_feed_pages
from marketlens.streaming import polling
from marketlens.streaming.ingest import read_page_stream


def test_runs_and_records_match_a_plain_loop(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(polling, "BLOCK_PAGES", 4)
    pages = read_feed_pages(spark, f"{data_root}/sf0.01")
    landing, target = f"{scratch}/landing", f"{scratch}/polled"
    for part in (1, 0):  # the later half lands first, and the stream stops in between
        pages.where(F.col("page_seq") % 2 == part).coalesce(1).write.mode("append").parquet(f"{landing}/feed_pages.parquet")
        polling.start_polling(target, read_page_stream(spark, landing), f"{scratch}/checkpoint").awaitTermination()
    expected, runs = [], {"trades": 1, "markets": 1, "events": 1, "tags": 1}
    for page in sorted(pages.collect(), key=lambda p: p.page_seq):
        if page.entity not in runs:
            continue
        try:
            body = json.loads(page.body)
        except ValueError:
            continue
        records = body.get("data") if isinstance(body, dict) else body
        records = records if isinstance(records, list) else []
        expected += [(page.entity, runs[page.entity], page.page_seq, pos, record) for pos, record in enumerate(records)]
        runs[page.entity] += len(records) < 100
    found = sorted(((*r[:4], json.loads(r.record)) for r in polling.polled_records(spark, target).collect()), key=lambda r: (r[2], r[3]))
    assert found == expected and max(runs.values()) > 2


def _write_page(folder, offset, n):
    with open(f"{folder}/tags-{offset}.json", "w", encoding="utf-8") as f:
        f.write(json.dumps([{"id": offset + i} for i in range(n)]) if n else "cut off [")


def test_a_restarted_stream_goes_on_after_the_last_page(spark, scratch):
    paged_feed.register(spark)
    options = {"endpoint": "tags", "fetcher": "files", "folder": scratch, "pause_s": "0", "limit": "5"}

    def poll():
        stream = spark.readStream.format("paged_feed").options(**options).load()
        query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint")
                 .start(f"{scratch}/out"))
        query.processAllAvailable()
        query.stop()
        return sorted(record["id"] for r in spark.read.parquet(f"{scratch}/out").collect() for record in json.loads(r.body))

    _write_page(scratch, 0, 5)
    _write_page(scratch, 5, 3)
    assert poll() == list(range(8))
    _write_page(scratch, 8, 5)  # new since the feed was caught up
    assert poll() == list(range(13))


def test_unreadable_pages_are_tried_again_then_passed_over(scratch):
    _write_page(scratch, 0, 0)  # made up: a page that never parses
    _write_page(scratch, 5, 2)
    poller = PagedFeedPoller({"endpoint": "tags", "fetcher": "files", "folder": scratch, "pause_s": "0", "limit": "5"})
    rows, end = poller.read(poller.initialOffset())
    assert [len(r[3]) for r in rows][:5] == [len("cut off [")] * paged_feed.MOST_UNREADABLE
    assert end == {"page": 6, "record": 7, "failed": 0}
    assert [r[3] for r in poller.readBetweenOffsets(poller.initialOffset(), end)][-1] == json.dumps([{"id": 5}, {"id": 6}])
