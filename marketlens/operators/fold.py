"""Keyed merge of new record versions into a stored table (an upsert).

Row-at-a-time ``INSERT ... ON CONFLICT DO UPDATE`` restated for whole tables. The
accepted records of a batch are first reduced to the first and the last version
of each conflict key. Stored rows are then corrected, not regrouped: each takes
the entity's update columns from its key's last version and keeps the others, so
every stored row stays, also where several share a key. Keys that no stored row
has become one new row each. Where the entity stamps an update time, a row with
more than one version gets the fetch time of its last.

Merged rows remember the places of their first and last version, so records may
arrive in any order and any number of times: the result is that of one merge of
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..schemas import Entity
from ..session import apply_plan_conf

# Where a merged row's first and last version came from. The first is null for rows
# stored before any merge, the last until a record corrects them.
PLACE = "struct<fetched_at:timestamp,page_seq:bigint,pos:int>"
PLACE_COLUMNS = ("_first_place", "_last_place")


def with_places(stored: DataFrame) -> DataFrame:
    """Stored rows with the places of their versions, null where unknown."""
    return stored.select("*", *[F.lit(None).cast(PLACE).alias(c) for c in PLACE_COLUMNS if c not in stored.columns])


def _frozen(entity: Entity) -> list[str]:
    return [c for c in entity.columns if c not in entity.key and c not in entity.update]


def key_versions(batch: DataFrame, entity: Entity) -> DataFrame:
    """Per conflict key of ``batch`` (accepted records with page_seq, pos and fetched_at):
    what its first and last version say, their places and the number of records."""
    apply_plan_conf(batch.sparkSession)
    order, place = F.struct("page_seq", "pos"), F.struct("fetched_at", "page_seq", "pos").cast(PLACE)
    return batch.groupBy(*entity.key).agg(
        F.min_by(F.struct(*_frozen(entity)), order).alias("first"), F.max_by(F.struct(*entity.update), order).alias("last"),
        F.min_by(place, order).alias("first_at"), F.max_by(place, order).alias("last_at"), F.count("*").alias("records"))


def key_time(name: str) -> str:
    """The time column in an entity's conflict key."""
    return "trade_time" if name == "trades" else "created_at"


def in_key_ranges(rows: DataFrame, entity: Entity) -> DataFrame:
    """Rows dealt out by ranges of their keys, times first: a task gets few dates, and a hot date has several tasks."""
    return rows.repartitionByRange(*_time_first(entity))


def _time_first(entity: Entity) -> list[str]:
    return sorted(entity.key, key=lambda c: c != key_time(entity.name))


def merge_versions(stored: DataFrame, versions: DataFrame, entity: Entity) -> DataFrame:
    """``stored`` (entity columns and, after earlier merges, version places) corrected by ``versions``, whose keys have no nulls.

    Stored rows are wide, so they move once: they meet their key's versions in the ranges in which they are then written.
    """
    stored, stamp, around = with_places(stored), entity.stamp, Window.partitionBy(*_time_first(entity))
    offered = versions.select(*entity.key, F.struct("first", "last", "first_at", "last_at").alias("_offered"))
    met = in_key_ranges(stored.unionByName(offered, allowMissingColumns=True), entity).withColumns({
        "_v": F.first("_offered", ignorenulls=True).over(around),
        "_known": F.max(F.col("_offered").isNull()).over(around)})
    # What is left of the versions themselves are keys that no stored row has.
    added = F.col("_offered").isNotNull()
    met = met.where(~added | ~F.col("_known"))

    made_by_record = F.col("_first_place").isNotNull()
    earlier = added | F.coalesce(made_by_record & (F.col("_v.first_at") < F.col("_first_place")), F.lit(False))
    later = F.col("_v.last_at").isNotNull() & F.coalesce(F.col("_v.last_at") > F.col("_last_place"), F.lit(True))
    out = {c: F.col(c) for c in entity.key}
    out |= {c: F.when(earlier, F.col(f"_v.first.{c}")).otherwise(F.col(c)) for c in _frozen(entity)}
    out |= {c: F.when(later, F.col(f"_v.last.{c}")).otherwise(F.col(c)) for c in entity.update}
    first_place = F.when(earlier, F.col("_v.first_at")).otherwise(F.col("_first_place"))
    last_place = F.when(later, F.col("_v.last_at")).otherwise(F.col("_last_place"))
    if stamp:
        several = last_place.isNotNull() & F.coalesce(first_place != last_place, F.lit(True))
        out[stamp] = F.when(several, last_place["fetched_at"]).otherwise(out[stamp])
    return met.select(*[out[c].alias(c) for c in entity.columns], first_place.alias("_first_place"), last_place.alias("_last_place"))


def keyed_merge(stored: DataFrame, batch: DataFrame, entity: Entity) -> DataFrame:
    """The whole merged table of ``stored`` rows and a ``batch`` of accepted records."""
    return merge_versions(stored, key_versions(batch, entity), entity).select(*entity.columns)


def key_actions(stored: DataFrame, versions: DataFrame, entity: Entity) -> DataFrame:
    """Per key of ``versions``: the key, ``action`` (``inserted`` where ``stored`` lacks it, else ``updated``) and ``records``."""
    keys, wanted = stored.select(*entity.key), [*entity.key, "records"]
    return (versions.select(*wanted).join(keys, list(entity.key), "left_anti").withColumn("action", F.lit("inserted"))
            .unionByName(versions.select(*wanted).join(keys, list(entity.key), "left_semi").withColumn("action", F.lit("updated"))))


def affected_keys(actions: DataFrame, entity: Entity) -> DataFrame:
    """Keys a merge touched: table_name, id, key_time, condition_id,
    transaction_hash (trades only), action and the number of records."""
    if entity.name == "trades":
        id_col, time_col = "proxy_wallet", "trade_time"
        cond, tx = F.col("condition_id"), F.col("transaction_hash")
    else:
        id_col = "market_id" if entity.name == "markets" else "id"
        time_col = "created_at"
        cond = tx = F.lit(None).cast("string")
    return actions.select(F.lit(entity.name).alias("table_name"), F.col(id_col).alias("id"),
                          F.col(time_col).alias("key_time"), cond.alias("condition_id"),
                          tx.alias("transaction_hash"), "action", "records")
