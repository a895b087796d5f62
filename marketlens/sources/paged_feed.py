"""A Spark data source that fetches a paged feed on the executors.

``spark.read.format("paged_feed")`` splits the first ``planned_pages`` pages into
``partitions`` contiguous ranges, so the partition count caps concurrent
requests. Each partition fetches its pages in order (``limit``/``offset``, plus
optional ``order`` and ``ascending`` parameters) and stops at its first short
page; the last one goes on past the plan until the feed ends. A page that can't
be read is kept as it came and doesn't end anything, but several in a row fail
the read. Rows are raw pages ``(page_seq, entity, fetched_at, body)``, the input of
ingest; a feed that shifts between requests may repeat records, which the keyed
merge absorbs.

``spark.readStream.format("paged_feed")`` polls on without end. Each request starts
where the last record stood, so a feed that was caught up goes on with what is new.
One request depends on the answer before it, so they come one at a time, up to
``pages_per_batch`` in a micro-batch and ``pause_s`` seconds apart. The position is
the stream's offset: a restart goes on after the last committed page. A page that
can't be read is kept, asked for again, and passed over after several attempts.

The fetcher is an option: ``http`` (GET ``<base_url>/<endpoint>?...``),
``files`` (``<folder>/<endpoint>-<offset>.json``, for landed or recorded
pages), or ``module:function`` taking ``(options, endpoint, offset, limit)``
and returning the body text.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader

from ..schemas import PAGE_SIZE

# An endpoint that answers so many times in a row without a page is down, not at its end.
MOST_UNREADABLE = 5
SCHEMA = "page_seq long, entity string, fetched_at timestamp, body string"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int | None):
        self.first, self.last = first, last


def _http_fetch(options, endpoint, offset, limit):
    params = {"limit": limit, "offset": offset}
    if options.get("order"):
        params["order"] = options["order"]
        params["ascending"] = options.get("ascending", "true")
    url = f"{options['base_url'].rstrip('/')}/{endpoint}?{urllib.parse.urlencode(params)}"
    timeout = float(options.get("timeout_s", "30"))
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        if resp.status != 200:
            raise IOError(f"{url}: HTTP {resp.status}")
        return resp.read().decode("utf-8")


def _file_fetch(options, endpoint, offset, limit):
    path = f"{options['folder'].rstrip('/')}/{endpoint}-{offset}.json"
    try:
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    except FileNotFoundError:
        offsets = [name[len(endpoint) + 1:-5] for name in os.listdir(options["folder"])
                   if name.startswith(f"{endpoint}-") and name.endswith(".json")]
        if any(int(o) > offset for o in offsets if o.isdigit()):
            raise  # a gap, not the end of the feed
        return "[]"


def _fetcher(options):
    kind = options.get("fetcher", "http")
    if kind == "http":
        return _http_fetch
    if kind == "files":
        return _file_fetch
    module, _, func = kind.partition(":")
    return getattr(importlib.import_module(module), func)


def record_count(body: str) -> int | None:
    """Records in a page body: a JSON array, or an object's data array. None if it holds neither."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, dict):
        doc = doc.get("data")
    return len(doc) if isinstance(doc, list) else None


class PagedFeedReader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)
        self.endpoint = self.options["endpoint"]
        self.limit = int(self.options.get("limit", PAGE_SIZE))
        self.planned = int(self.options.get("planned_pages", "1000"))
        self.parts = max(1, int(self.options.get("partitions", "8")))

    def partitions(self):
        step = -(-self.planned // self.parts)
        starts = range(0, self.planned, step)
        return [PageRange(i, None if i == starts[-1] else i + step) for i in starts]

    def read(self, partition: PageRange):
        fetch, page, unreadable = _fetcher(self.options), partition.first, 0
        while partition.last is None or page < partition.last:
            body = fetch(self.options, self.endpoint, page * self.limit, self.limit)
            yield (page, self.endpoint, dt.datetime.now(dt.timezone.utc), body)
            records = record_count(body)
            unreadable = unreadable + 1 if records is None else 0
            if unreadable == MOST_UNREADABLE:
                raise IOError(f"{self.endpoint}: {unreadable} unreadable pages up to page {page}")
            if records is not None and records < self.limit:
                return
            page += 1


class PagedFeedPoller(SimpleDataSourceStreamReader):
    """Offsets hold the next ``page`` number, the next ``record`` and the ``failed`` attempts to read it."""

    def __init__(self, options):
        self.options = dict(options)
        self.endpoint = self.options["endpoint"]
        self.limit = int(self.options.get("limit", PAGE_SIZE))
        self.pages = int(self.options.get("pages_per_batch", "10"))
        self.pause = float(self.options.get("pause_s", "10"))

    def initialOffset(self) -> dict:
        return {"page": 0, "record": 0, "failed": 0}

    def _poll(self, at: dict, last_page: int, last_record: int | None = None):
        """Pages from ``at`` on, each with the offset after it, until the feed is caught up."""
        fetch = _fetcher(self.options)
        while at["page"] < last_page:
            limit = self.limit if last_record is None else min(self.limit, max(1, last_record - at["record"]))
            body = fetch(self.options, self.endpoint, at["record"], limit)
            records = record_count(body)
            if records == 0:
                return
            if records is None:
                failed = (at["failed"] + 1) % MOST_UNREADABLE
                at = {"page": at["page"] + 1, "record": at["record"] + (0 if failed else self.limit), "failed": failed}
            else:
                at = {"page": at["page"] + 1, "record": at["record"] + records, "failed": 0}
            yield (at["page"] - 1, self.endpoint, dt.datetime.now(dt.timezone.utc), body), at
            time.sleep(self.pause)
            if records is not None and records < limit:
                return

    def read(self, start: dict):
        found = list(self._poll(start, start["page"] + self.pages))
        return iter([row for row, _ in found]), found[-1][1] if found else start

    def readBetweenOffsets(self, start: dict, end: dict):
        """The same pages again, after a stop before they were committed."""
        return iter([row for row, _ in self._poll(start, end["page"], end["record"])])


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)

    def simpleStreamReader(self, schema):
        return PagedFeedPoller(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedFeedSource)
