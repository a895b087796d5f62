"""Column expressions shared by the operators that run on SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Prefix sums copy what they have so far, so they go in blocks of this length.
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside lambda functions."""
    return F.get(F.transform(F.array(value), body), 0)


def _running(values: Column) -> Column:
    """Inclusive prefix sums of a short array of longs."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("sums"))

    def add(seen, value):
        total = seen["total"] + value
        return F.struct(total.alias("total"), F.concat(seen["sums"], F.array(total)).alias("sums"))

    return F.aggregate(values, start, add, lambda seen: seen["sums"])


def running_totals(values: Column) -> Column:
    """Inclusive prefix sums of an array of longs, whatever its length."""

    def join_blocks(blocks):
        ends = _running(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return let(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            block, lambda total: total + F.coalesce(F.get(ends, i - 1), F.lit(0))))))

    def blocks(values):
        return F.transform(F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK)),
                           lambda start: _running(F.slice(values, start, _BLOCK)))

    return let(values, lambda values: F.when(F.size(values) > 0, let(blocks(values), join_blocks))
               .otherwise(F.array().cast("array<bigint>")))


def pattern_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern: array of (start, end, match).

    Positions count code points; ``end`` is exclusive. The pattern must not match
    the empty string.
    """

    def locate(found):
        gaps = F.split(text, pattern, -1)
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                             lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("long"))
        return F.zip_with(found, running_totals(lengths), lambda match, end: F.struct(
            (end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("match")))

    nothing = F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, locate(found)).otherwise(nothing))
