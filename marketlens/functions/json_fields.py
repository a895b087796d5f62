"""Typed extraction of raw feed-record fields held as VARIANT values.

Each extractor takes a record member ``v`` (VARIANT: SQL NULL when the key
is absent, a variant null for JSON null) and its type name ``t``
(``schema_of_variant(v)``), and returns ``(value, bad)``:

* an absent key gives NULL (the caller applies defaults for absent keys);
* an explicit JSON null gives NULL;
* a present value that cannot be read as the column type sets ``bad``,
  which rejects the whole record.

Callers materialize ``v`` and ``t`` as columns first, so each member is
looked up and typed once however many rules read it.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..schemas import BIGINT, BOOL, DOUBLE, INT, ISO_TIME, JSON_DOC, TEXT, Field

# ISO-8601 instant: full date, optional time with optional fraction, and an
# optional zone (Z or an offset) that is only allowed after a time.
ISO_INSTANT = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
               r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$")
# Earliest and latest epoch seconds accepted (years 0001 to 9999).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
# Text that counts as a number; casts would also take NaN, Infinity and type suffixes.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# JSON texts that count as falsy documents: {}, [], "", false, null.
FALSY_JSON = ("{}", "[]", '""', "false", "null")
# Kinds whose rules need the member's variant type.
TYPED_KINDS = (BOOL, INT, BIGINT, DOUBLE, ISO_TIME, JSON_DOC)



def raw(rec: Column, key: str) -> Column:
    """The member ``key`` of a record as VARIANT."""
    return F.variant_get(rec, f"$.{key}", "variant")


def is_present(v: Column) -> Column:
    """Present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def needs_type(f: Field) -> bool:
    return f.kind in TYPED_KINDS or f.kind.startswith("decimal")


def _present(v: Column, p: Column | None) -> Column:
    return is_present(v) if p is None else p


def as_text(v: Column, p: Column | None = None) -> Column:
    """A string value as is; any other JSON value as its JSON text."""
    return F.when(_present(v, p), F.try_variant_get(v, "$", "string"))


def _no_number(v, t):
    """Booleans, and text that isn't written as a number."""
    return (t == "BOOLEAN") | ((t == "STRING") & ~F.try_variant_get(v, "$", "string").rlike(NUMBER))


def _numeric(v, t, ddl, p=None):
    val = F.try_variant_get(v, "$", ddl)
    bad = _present(v, p) & (val.isNull() | _no_number(v, t))
    return F.when(~bad, val), bad


def as_decimal(v: Column, t: Column, ddl: str, p: Column | None = None):
    """JSON number or numeric string, rounded half away from zero to the
    column's scale. Booleans, other text and values that do not fit are bad."""
    return _numeric(v, t, ddl, p)


def as_double(v: Column, t: Column, p: Column | None = None):
    return _numeric(v, t, "double", p)


def as_int(v: Column, t: Column, p: Column | None = None):
    """Whole number after rounding half away from zero, within int range."""
    val = F.try_variant_get(v, "$", "decimal(38,0)").try_cast("int")
    bad = _present(v, p) & (val.isNull() | _no_number(v, t))
    return F.when(~bad, val), bad


def as_bool(v: Column, t: Column, p: Column | None = None):
    """Only JSON booleans are booleans."""
    ok = t == "BOOLEAN"
    present = _present(v, p)
    return F.when(present & ok, F.variant_get(v, "$", "boolean")), present & ~ok


def as_epoch_seconds(v: Column, t: Column, p: Column | None = None):
    """Epoch seconds: a JSON integer in the supported range whenever the key
    is present; an explicit null is bad too."""
    val = F.try_variant_get(v, "$", "bigint")
    good = _present(v, p) & t.isin(*INTEGER_TYPES) & val.between(MIN_EPOCH_SECONDS,
                                                                 MAX_EPOCH_SECONDS)
    return F.when(good, val), v.isNotNull() & ~F.coalesce(good, F.lit(False))


def parse_iso_instant(s: Column) -> tuple[Column, Column]:
    """Strict ISO-8601 text to a UTC instant.

    Empty text is NULL; text that is not a full date with optional time and
    zone, or names an impossible date, is bad. Text without a zone is UTC.
    """
    date = F.regexp_extract(s, ISO_INSTANT, 1)
    time = F.regexp_extract(s, ISO_INSTANT, 2)
    zone = F.regexp_extract(s, ISO_INSTANT, 3)
    canonical = F.concat(date, F.lit("T"),
                         F.when(time == "", F.lit("00:00:00"))
                         .when(F.length(time) == 5, F.concat(time, F.lit(":00")))
                         .otherwise(time),
                         F.when(zone == "", F.lit("Z")).otherwise(zone))
    ts = F.when(s.rlike(ISO_INSTANT), canonical.try_cast("timestamp"))
    return F.when(s != "", ts), (s != "") & ts.isNull()


def as_iso_time(v: Column, t: Column, p: Column | None = None):
    is_str = t == "STRING"
    ts, bad_text = parse_iso_instant(F.when(is_str, F.variant_get(v, "$", "string")))
    bad = _present(v, p) & (~is_str | F.coalesce(bad_text, F.lit(False)))
    return F.when(~bad, ts), bad


def as_json_doc(v: Column, t: Column, p: Column | None = None) -> Column:
    """A nested document kept as JSON text; falsy values ({}, [], "", 0,
    false, null) become NULL."""
    j = F.to_json(v)
    numeric = ~t.isin("STRING", "BOOLEAN") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")
    zero = numeric & (F.try_variant_get(v, "$", "double") == 0)
    falsy = j.isin(*FALSY_JSON) | F.coalesce(zero, F.lit(False))
    return F.when(_present(v, p) & ~falsy, j)


def extract(v: Column, t: Column | None, f: Field,
            p: Column | None = None) -> tuple[Column, Column]:
    """``(value, bad)`` for one declared field from its member, its type and
    (optionally) its precomputed presence flag."""
    kind = f.kind
    if kind == TEXT:
        return as_text(v, p), F.lit(False)
    if kind == BOOL:
        return as_bool(v, t, p)
    if kind == INT:
        return as_int(v, t, p)
    if kind == BIGINT:
        return as_decimal(v, t, "bigint", p)
    if kind == DOUBLE:
        return as_double(v, t, p)
    if kind == ISO_TIME:
        return as_iso_time(v, t, p)
    if kind == JSON_DOC:
        return as_json_doc(v, t, p), F.lit(False)
    if kind.startswith("decimal"):
        return as_decimal(v, t, kind, p)
    raise ValueError(f"field {f.column} has no JSON extractor ({kind})")
