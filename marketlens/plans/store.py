"""A folder of merged tables, of which a run replaces only the parts it touched.

Tables are kept in parts: stored entities by their key's UTC time, others as
their writer chooses. Layout under ``root``:

* ``data/<run>/<table>/part=<part>/``: rows that a run wrote, never changed again;
* ``commits/<number>``: where every part of every table is since that commit;
* ``rejects/batch=<label>/``: what one batch of pages couldn't load.

A run writes its parts first and then adds one commit file by renaming it into
place. Until then readers see the tables as they were, and a run that stops
early leaves only files that no commit names. Tables given to ``seed`` are read
where the store has no part of its own; they are neither copied nor changed.

Writers are assumed to be one at a time; this is not a table format.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..functions.times import utc_date
from ..operators.fold import PLACE_COLUMNS, key_time, with_places
from ..schemas import ENTITIES

WHOLE, NO_DATE = "all", "none"
# Hashes and addresses fill most of a trade; this codec halves their hexadecimal digits, which the default keeps.
CODEC = "zstd"
# Characters of the date that name a part: a day, or a month or year for tables with few rows a day.
PART_CHARS = {"trades": 10, "market_events": 10, "markets": 7, "tags": 4}
REJECTS_SCHEMA = "page_seq long, pos int, entity string, reason string, label string, record string"


def date_part(name: str) -> Column:
    """The part of a stored entity that a row belongs to: its key's UTC date, month or year."""
    return F.coalesce(F.substring(utc_date(key_time(name)).cast("string"), 1, PART_CHARS[name]), F.lit(NO_DATE))


def _first_day(part: str) -> dt.datetime:
    return dt.datetime.fromisoformat((part + "-01-01")[:10]).replace(tzinfo=dt.timezone.utc)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._seeds: dict[str, DataFrame] = {}
        # Folders that this object wrote: scratch, current parts, and parts replaced by its last commit.
        self._scratch, self._written, self._replaced = [], set(), []
        self._pending: dict[str, dict] = {}  # parts written by runs that aren't committed yet

    # ------------------------------------------------------------ commits

    def _file(self, path: str):
        """A Hadoop path and its file system, so that any storage Spark writes to will do."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        folder, files = self._file(path)
        return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []

    def _state(self) -> tuple[int, dict]:
        """The last commit's number and what it says."""
        last = max((int(name) for name in self._names(f"{self.root}/commits") if name.isdigit()), default=0)
        if not last:
            return 0, {"tables": {}, "notes": {}}
        return last, json.loads(self.spark.read.text(f"{self.root}/commits/{last:012}", wholetext=True).first()[0])

    def commit(self, run: str, notes: dict | None = None) -> None:
        """Make all parts that ``run`` wrote current at once, with ``notes`` to be kept beside them."""
        number, state = self._state()
        replaced = []
        for name, (schema, parts) in self._pending.pop(run, {}).items():
            before = state["tables"].get(name, {"parts": {}})["parts"]
            replaced += [self._part_path(before[part], name, part) for part in parts if before.get(part)]
            state["tables"][name] = {"schema": schema, "parts": before | parts}
        state["notes"] |= notes or {}
        draft, files = self._file(f"{self.root}/commits/_{run}")
        out = files.create(draft)
        try:
            out.write(bytearray(json.dumps(state), "utf-8"))
        finally:
            out.close()
        if not files.rename(draft, self._file(f"{self.root}/commits/{number + 1:012}")[0]):
            raise IOError(f"can't record the commit of run {run}")
        self._replaced.append([path for path in replaced if path in self._written])

    def note(self, name: str):
        """What the last commit with a note of this name said; None if there was none."""
        return self._state()[1]["notes"].get(name)

    def tidy(self) -> None:
        """Delete this object's scratch rows and the parts of its own that an earlier commit than its last replaced.

        For writers that run on and on; rows read before the last commit can't be read afterwards.
        """
        paths, self._scratch = self._scratch, []
        while len(self._replaced) > 1:
            paths += self._replaced.pop(0)
        for path in paths:
            folder, files = self._file(path)
            files.delete(folder, True)

    # ------------------------------------------------------------ tables

    def _part_path(self, run: str, name: str, part: str) -> str:
        return f"{self.root}/data/{run}/{name}/part={part}"

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Tables to start from."""
        self._seeds |= tables

    def exists(self, name: str) -> bool:
        return name in self._seeds or name in self._state()[1]["tables"]

    def _seed_rows(self, name: str, own: Collection[str], parts: Collection[str] | None) -> DataFrame:
        rows, part, time = self._seeds[name], date_part(name), F.col(key_time(name))
        if parts is not None:
            days = sorted(_first_day(p) for p in parts if p != NO_DATE)
            if days and NO_DATE not in parts:  # plain bounds reach the scan
                span = {10: 1, 7: 31, 4: 366}[PART_CHARS[name]]
                rows = rows.where((time >= F.lit(days[0])) & (time < F.lit(days[-1] + dt.timedelta(days=span))))
            rows = rows.where(part.isin(list(parts)))
        return rows.where(~part.isin(list(own))) if own else rows

    def read(self, name: str, parts: Collection[str] | None = None, places: bool = False) -> DataFrame:
        """A table, or some ``parts`` of it; with ``places``, also where its rows' versions came from."""
        entity, entry = ENTITIES.get(name), self._state()[1]["tables"].get(name)
        own = entry["parts"] if entry else {}
        paths = [self._part_path(run, name, part) for part, run in own.items() if run and (parts is None or part in parts)]
        found = None
        if entry:
            schema = StructType.fromJson(json.loads(entry["schema"]))
            found = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        if name in self._seeds:
            seeds = with_places(self._seed_rows(name, own, parts))
            found = seeds if found is None else found.unionByName(seeds)
        return found.select(*entity.columns, *(PLACE_COLUMNS if places else ())) if entity else found

    def new_run(self) -> str:
        return uuid.uuid4().hex[:12]

    def write(self, run: str, name: str, rows: DataFrame, part: Column | None = None, touched: Collection[str] = ()) -> None:
        """Write a run's rows as whole parts; ``touched`` parts without rows become empty.

        Rows of stored entities are expected in ranges of their keys, as a merge leaves them; else each date gets many files.
        """
        schema = rows.schema.json()
        if name in ENTITIES:
            part = date_part(name)
        rows = rows.withColumn("part", F.lit(WHOLE) if part is None else part.cast("string"))
        rows.write.option("compression", CODEC).partitionBy("part").parquet(f"{self.root}/data/{run}/{name}")
        written = [n.removeprefix("part=") for n in self._names(f"{self.root}/data/{run}/{name}") if n.startswith("part=")]
        self._written |= {self._part_path(run, name, p) for p in written}
        touched = [WHOLE] if part is None else touched
        self._pending.setdefault(run, {})[name] = (schema, {p: None for p in touched} | {p: run for p in written})

    def stage(self, run: str, name: str, rows: DataFrame) -> DataFrame:
        """Write rows that a run uses more than once and read them back."""
        path = f"{self.root}/data/{run}/_{name}"
        rows.write.option("compression", CODEC).parquet(path)
        self._scratch.append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    # ------------------------------------------------------------ rejects

    def write_rejects(self, label: str, rejects: DataFrame) -> None:
        """Keep what a batch couldn't load; the same batch written again replaces its own."""
        rejects.write.mode("overwrite").parquet(f"{self.root}/rejects/batch={label}")

    def read_rejects(self) -> DataFrame:
        """Everything set aside so far, once for each page and position."""
        if not self._names(f"{self.root}/rejects"):
            return self.spark.createDataFrame([], REJECTS_SCHEMA)
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(f"{self.root}/rejects").drop("batch").dropDuplicates(["page_seq", "pos"])
