"""Reading CSV exports, from a table of whole files or from files on storage.

A quoted field may hold line breaks, so whether a line starts a record depends on
all quotes before it. Each file is therefore taken in blocks of lines: blocks are
counted on their own, a prefix sum over the blocks tells how each one starts, and
so many tasks share one file. The lines of one record are joined again, parsed by
``from_csv``, and their fields mapped to columns by the file's own header. Records
that end inside an open quote, have the wrong number of fields, or hold an
unreadable value go to a reject output with their file, record number and raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.components import staged
from ..schemas import MARKETS, TRADES, Entity

# Times in the exports carry no zone; they are written two hours ahead of UTC.
EXPORT_SOURCE_OFFSET = "+02:00"
# Market exports name the neg_risk column "+".
MARKET_EXPORT_ALIASES = {"+": "neg_risk"}
# A quoted field, with doubled quotes inside; possessive so long fields
# are matched without backtracking.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"

FIELD_COUNT = "field_count"
OPEN_QUOTE = "open_quote"
BAD_VALUE = "bad_value"
#: Lines of a stored file that are counted in one piece.
BLOCK_LINES = 10_000


@dataclass
class ExportLoad:
    """What was read. Rows of exports start with export_id, those of files on storage with file."""

    rows: DataFrame      # export_id, line, exported_at, typed entity columns, record
    rejects: DataFrame   # export_id, line, reason, record


def _earlier_blocks(lines: DataFrame, file: list[str], count: str, out: str) -> DataFrame:
    """``lines`` with the sum of ``count`` over all earlier blocks of their file."""
    before = Window.partitionBy(*file).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block, not for each line.
    blocks = lines.groupBy(*file, "block").agg(F.sum(count).alias("_sum")).select(
        *file, "block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(out))
    return lines.join(blocks, [*file, "block"])


def csv_records(lines: DataFrame, file: list[str]) -> DataFrame:
    """The records of ``lines`` (``file`` columns, block, at, text; ``at`` orders a block's lines).

    One row per record: the ``file`` columns, record_no (1 = the header), text, and
    ``complete`` (false when it ends inside a quote).
    """
    so_far = Window.partitionBy(*file, "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("_q", F.length("text") - F.length(F.regexp_replace("text", '"', "")))
    lines = _earlier_blocks(lines, file, "_q", "_q_before")
    lines = lines.withColumn("_cum_q", F.col("_q_before") + F.sum("_q").over(so_far))
    lines = lines.withColumn("_starts", (((F.col("_cum_q") - F.col("_q")) % 2) == 0).cast("int"))
    lines = _earlier_blocks(lines, file, "_starts", "_n_before")
    lines = lines.withColumn("record_no", F.col("_n_before") + F.sum("_starts").over(so_far))
    records = lines.groupBy(*file, "record_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "text"))).alias("_parts"), F.max("_cum_q").alias("_cum_q"))
    text = F.array_join(F.transform("_parts", lambda p: p["text"]), "\n")
    return records.select(*file, "record_no", text.alias("text"), ((F.col("_cum_q") % 2) == 0).alias("complete"))


def export_records(exports: DataFrame) -> DataFrame:
    """The CSV records of exports held as one row for each file."""
    lines = exports.select("export_id", "exported_at", F.posexplode(F.split(F.col("content"), "\n")).alias("at", "text"))
    return csv_records(lines.withColumn("block", F.floor(F.col("at") / BLOCK_LINES)), ["export_id", "exported_at"])


def with_fields(df: DataFrame, n: int, out_col: str = "_fields") -> DataFrame:
    """Adds the record's first ``n`` fields as array<string> (empty is
    NULL). The record is parsed once, in its own projection."""
    schema = ", ".join(f"c{i} string" for i in range(n))
    parsed = df.withColumn("_parsed", F.from_csv(F.col("text"), schema,
                                                  {"escape": '"', "mode": "PERMISSIVE"}))
    return parsed.withColumn(out_col, F.array(*[F.col(f"_parsed.c{i}") for i in range(n)])) \
        .drop("_parsed")


def field_count(text: Column) -> Column:
    """Number of fields: commas outside quoted fields, plus one."""
    bare = F.regexp_replace(text, _QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def _local_time(s: Column, offset: str):
    ok = s.rlike(_LOCAL_TIME)
    ts = F.when(ok, F.concat(F.regexp_replace(s, " ", "T"), F.lit(offset)).try_cast("timestamp"))
    return ts, ts.isNull()


def _typed(s: Column, dtype, offset: str):
    """(value, bad) for one CSV field text; empty text is NULL."""
    name = dtype.simpleString()
    empty = s.isNull() | (s == "")
    if name == "string":
        return F.when(~empty, s), F.lit(False)
    if name == "boolean":
        val = F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
        return F.when(~empty, val), ~empty & val.isNull()
    if name == "timestamp":
        val, bad = _local_time(s, offset)
        return F.when(~empty, val), ~empty & bad
    val = s.try_cast(name)
    return F.when(~empty, val), ~empty & val.isNull()


def load_exports(exports: DataFrame, entity: Entity, kind: str,
                 aliases: dict[str, str] | None = None, offset: str = EXPORT_SOURCE_OFFSET) -> ExportLoad:
    """Typed rows and rejects of the exports of one kind."""
    records = export_records(exports.where(F.col("kind") == kind))
    return _typed_records(records, ["export_id", "exported_at"], entity, aliases or {}, offset)


def _typed_records(recs: DataFrame, file: list[str], entity: Entity, aliases: dict[str, str], offset: str) -> ExportLoad:
    """Typed rows and rejects of ``csv_records``. The first of the ``file`` columns tells files apart."""
    name, *more = file
    # Headers, rows and rejects all read the records.
    recs = staged(recs.where(~((F.col("text") == "") & F.col("complete"))), "csv-records")
    width = len(entity.fields) + 2
    head = with_fields(recs.where(F.col("record_no") == 1), width, "_h")
    head = head.select(name, F.transform(F.slice("_h", 1, field_count(F.col("text"))),
                                         lambda h: _rename(h, aliases)).alias("_header"))
    # Position of each stored column in this file's header (0 when absent).
    positions = head.select(name, F.size("_header").alias("_width"), *[
        F.array_position("_header", f.column).cast("int").alias(f"_p_{f.column}")
        for f in entity.fields])
    data = with_fields(recs.where(F.col("record_no") > 1), width).join(positions, name)
    data = data.select(name, (F.col("record_no") - 1).cast("long").alias("line"),
                       *more, "text", "complete", "_fields", "_width",
                       *[f"_p_{f.column}" for f in entity.fields])
    count_ok = field_count(F.col("text")) == F.col("_width")
    values, bads = [], F.lit(False)
    for f in entity.fields:
        pos = F.col(f"_p_{f.column}")
        s_ = F.when(pos > 0, F.try_element_at("_fields", pos))
        val, bad = _typed(s_, f.dtype, offset)
        values.append(val.cast(f.dtype).alias(f.column))
        bads = bads | F.coalesce(bad, F.lit(False))
    typed = data.select(name, "line", *more, "text", "complete",
                        count_ok.alias("_count_ok"), *values, bads.alias("_bad"))
    reason = (F.when(~F.col("complete"), F.lit(OPEN_QUOTE))
              .when(~F.col("_count_ok"), F.lit(FIELD_COUNT))
              .when(F.col("_bad"), F.lit(BAD_VALUE)))
    typed = typed.withColumn("_reason", reason)
    rows = typed.where(F.col("_reason").isNull()).select(name, "line", *more, *entity.columns, F.col("text").alias("record"))
    rejects = typed.where(F.col("_reason").isNotNull()).select(
        name, "line", F.col("_reason").alias("reason"), F.col("text").alias("record"))
    return ExportLoad(rows=rows, rejects=rejects)


def _rename(h: Column, aliases: dict[str, str]) -> Column:
    out = h
    for src, dst in aliases.items():
        out = F.when(h == src, F.lit(dst)).otherwise(out)
    return out


def load_trade_exports(exports: DataFrame, offset: str = EXPORT_SOURCE_OFFSET) -> ExportLoad:
    return load_exports(exports, TRADES, "trades", offset=offset)


def load_market_exports(exports: DataFrame, offset: str = EXPORT_SOURCE_OFFSET) -> ExportLoad:
    """Market exports; their extra ``id`` column (always empty) maps to no
    stored column and is dropped."""
    return load_exports(exports, MARKETS, "markets", aliases=MARKET_EXPORT_ALIASES, offset=offset)


def read_csv_files(spark, path: str, entity: Entity, aliases: dict[str, str] | None = None,
                   offset: str = EXPORT_SOURCE_OFFSET) -> ExportLoad:
    """Typed rows and rejects from CSV export files on storage.

    Spark splits large files by lines; each split is a block of its file. Line
    breaks of any kind inside fields are read as ``\\n``.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
    return _typed_records(csv_records(lines, ["file"]), ["file"], entity, aliases or {}, offset)
