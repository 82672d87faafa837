"""Running totals and bound values inside arrays, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For each element of an integer array, what it and all before it merge to.

    ``merge`` is associative and ``start`` its neutral element.  Each pass
    merges every element with the one twice as far back as the pass before, so
    n elements take n log n steps.  Adding them to an array one by one would
    copy it each time.
    """

    def double(merged: Column, step: Column) -> Column:
        back = F.least(F.pow(F.lit(2), step - 1).cast("int"), F.size(merged))
        earlier = F.concat(F.array_repeat(F.lit(start), back), F.slice(merged, F.lit(1), F.size(merged) - back))
        return F.zip_with(merged, earlier, merge)

    def passes(given: Column) -> Column:
        count = F.greatest(F.ceil(F.log2(F.size(given).cast("double"))).cast("int"), F.lit(1))
        return F.aggregate(F.sequence(F.lit(1), count), given, double)

    return let(values, passes)
