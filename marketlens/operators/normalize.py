"""Normalization of raw feed records into typed entity rows.

Input rows are unwrapped records (``page_seq, entity, fetched_at, pos,
rec``) with ``rec`` a VARIANT. Output rows carry the entity's typed columns
plus ``_reason`` (NULL when accepted, else ``missing_key`` or
``bad_value``), ``_label`` for reject reports and ``_record``, a rejected
element as JSON text. One projection per entity, built from its declared fields.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, functions as F

from ..functions import json_fields as J
from ..schemas import DERIVED, ENTITIES, MARKET_EVENTS, TRADES, Entity
from ..session import apply_plan_conf

MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
UNKNOWN_ENTITY = "unknown_entity"
BAD_PAGE = "bad_page"
LABEL_CHARS = 100


@cache
def _projections(name: str) -> list[list]:
    """The columns of an entity's four projections: members, member types, field values and flags, final columns.

    Each JSON member is looked up and typed once. Columns name what they read, so
    one set serves every batch; building it takes thousands of calls to the JVM.
    """
    entity = ENTITIES[name]
    fields = [f for f in entity.fields if f.kind != DERIVED]
    keys = sorted({f.json_key for f in fields} | set(entity.required)
                  | ({entity.label_key} if entity.label_key else set()))
    typed_keys = sorted({f.json_key for f in fields if J.needs_type(f)})
    base = ["page_seq", "pos", "fetched_at", "_record"]

    members = ["page_seq", "pos", "fetched_at", F.to_json("rec").alias("_record"),
               *[J.raw(F.col("rec"), k).alias(f"_r_{k}") for k in keys]]
    typed = ["*", *[F.schema_of_variant(f"_r_{k}").alias(f"_t_{k}") for k in typed_keys],
             *[J.is_present(F.col(f"_r_{k}")).alias(f"_p_{k}") for k in keys]]

    def v(key):
        return F.col(f"_r_{key}")

    def t(key):
        return F.col(f"_t_{key}") if key in typed_keys else None

    def p(key):
        return F.col(f"_p_{key}")

    cols = []
    for f in fields:
        if entity is TRADES and f.column == "timestamp":
            val, bad = J.as_epoch_seconds(v("timestamp"), t("timestamp"), p("timestamp"))
        else:
            val, bad = J.extract(v(f.json_key), t(f.json_key), f, p(f.json_key))
        if entity is MARKET_EVENTS and f.column == "creation_date":
            # An absent, null or empty creation date means the fetch time.
            empty = F.coalesce(J.as_text(v(f.json_key), p(f.json_key)) == "", F.lit(False))
            val = F.when(~p(f.json_key) | empty, F.col("fetched_at")).otherwise(val)
        if f.has_default:
            val = F.when(v(f.json_key).isNull(), F.lit(f.default)).otherwise(val)
        cols += [val.cast(f.dtype).alias(f"_v_{f.column}"),
                 F.coalesce(bad, F.lit(False)).alias(f"_b_{f.column}")]
    missing = F.lit(False)
    for k in entity.required:
        missing = missing | ~p(k)
    if entity.label_key:
        label = F.substring(F.coalesce(J.as_text(v(entity.label_key), p(entity.label_key)),
                                       F.lit("N/A")), 1, LABEL_CHARS)
    else:
        label = F.lit(None).cast("string")
    if entity is TRADES:
        cols.append(v("timestamp").isNull().alias("_ts_absent"))
    valued = [*base, *cols, missing.alias("_missing"), label.alias("_label")]

    final = {f.column: F.col(f"_v_{f.column}") for f in fields}
    if entity is TRADES:
        final["trade_time"] = F.when(F.col("_ts_absent"), F.timestamp_seconds(F.lit(0))) \
            .otherwise(F.timestamp_seconds(F.col("_v_timestamp")))
        final["created_at"] = F.col("fetched_at")
    if entity is MARKET_EVENTS:
        title = F.col("_v_title")
        final["title"] = F.when(title.isNull() | (title == ""),
                                F.concat(F.lit("Event "), F.col("_v_id"))).otherwise(title)
        final["created_at"] = F.col("fetched_at")
        final["updated_at"] = F.col("fetched_at")
    bad_any = F.lit(False)
    for f in fields:
        bad_any = bad_any | F.col(f"_b_{f.column}")
    # A required value may also turn out null once converted, as an empty date does.
    missing = F.col("_missing")
    for f in fields:
        if f.json_key in entity.required:
            missing = missing | (F.col(f"_v_{f.column}").isNull() & ~F.col(f"_b_{f.column}"))
    reason = F.when(missing, F.lit(MISSING_KEY)).when(bad_any, F.lit(BAD_VALUE))
    return [members, typed, valued, [
        "page_seq", "pos", "fetched_at",
        *[final[f.column].cast(f.dtype).alias(f.column) for f in entity.fields],
        reason.alias("_reason"), "_label", F.when(reason.isNotNull(), F.col("_record")).alias("_record")]]


def normalize_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Typed rows for one entity's records, accepted and rejected alike.

    Columns: page_seq, pos, fetched_at, the entity columns, _reason,
    _label, _record. Filter on ``_reason IS NULL`` for the accepted rows.
    """
    apply_plan_conf(records.sparkSession)
    rows = records.where(F.col("entity") == entity.feed)
    for columns in _projections(entity.name):
        rows = rows.select(*columns)
    return rows


def accepted(normalized: DataFrame, entity: Entity, keep_order: bool = True) -> DataFrame:
    """Accepted rows: the entity columns, plus page_seq, pos and fetched_at
    when ``keep_order`` (the merge orders versions by them)."""
    cols = (["page_seq", "pos", "fetched_at"] if keep_order else []) + entity.columns
    return normalized.where(F.col("_reason").isNull()).select(*cols)


def rejected(normalized: DataFrame, entity: Entity) -> DataFrame:
    return normalized.where(F.col("_reason").isNotNull()).select(
        "page_seq", "pos", F.lit(entity.feed).alias("entity"), F.col("_reason").alias("reason"),
        F.col("_label").alias("label"), F.col("_record").alias("record"))
