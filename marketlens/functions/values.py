"""Column expressions for trade values and market shares."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F


def trade_value(size="size", price="price") -> Column:
    """Value of a trade, size x price, exact as decimal(28,12)."""
    return F.col(size) * F.col(price) if isinstance(size, str) else size * price


def has_value(size="size", price="price") -> Column:
    return F.col(size).isNotNull() & F.col(price).isNotNull()


def share_percent(position, volume) -> Column:
    """Position as a percentage of market volume, as an unrounded double.

    Uses ``try_divide`` so a zero volume gives NULL instead of an error.
    """
    return F.try_divide(position.cast("double"), volume.cast("double")) * F.lit(100.0)


def exceeds_share(position, volume, min_share_percent: float) -> Column:
    """Exactly ``position * 100 > volume * min_share_percent``, in decimals.

    Doubles misjudge boundary cases (7 of 100 at 7%), and decimal division
    rounds away small excesses, so the test cross-multiplies exact decimals.
    """
    share = Decimal(str(min_share_percent))
    digits = max(-share.as_tuple().exponent, 0)
    share_col = F.lit(share).cast(f"decimal({min(18, len(share.as_tuple().digits) + digits + 1)},{digits})")
    left = position.cast("decimal(34,12)") * F.lit(100).cast("decimal(3,0)")
    return left > volume * share_col
