"""Comparison helpers: Spark results against DuckDB SQL or brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "marketlens" / "plans" / "sql"


def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(folder: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def canon(rows, digits=6):
    out = []
    for r in rows:
        vals = r.asDict(recursive=False).values() if hasattr(r, "asDict") else r
        out.append(tuple(_norm(v, digits) for v in vals))
    return Counter(out)


def assert_same_rows(actual, expected, digits=6):
    a, e = canon(actual, digits), canon(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
