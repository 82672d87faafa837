"""Numeric helpers with the report's exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, decimals: int = 2) -> Column:
    """Round by scaling the binary value and rounding half to even.

    This is the rounding of published reports: ``0.125`` becomes ``0.12`` and
    ``0.545`` becomes ``0.55`` because of its binary value.  ``F.round`` and
    ``F.bround`` round the decimal expansion instead and disagree on such
    values.
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous * 100``; null when previous is null or 0."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


ROUND_SQL = "(round_even(({x}) * 100, 0) / 100)"
PERCENT_CHANGE_SQL = "(({cur}) - ({prev})) / nullif(({prev}), 0) * 100"
