"""Order keys for tie-broken first/last aggregates.

The open of a day is the start price of its earliest bar, the lowest start
price winning a tie on time; the close is the end price of the latest bar,
the highest end price winning.  ``min_by(start, struct(minute, start))``
says exactly that.  A struct order key makes Spark plan a sort-based
aggregate (partial aggregation still happens on the map side, after a
local sort).  Packing (minute, price) into one decimal keeps a hash
aggregate, but the double-to-decimal casts cost more than the sort: on the
sf0.1 bars the struct key ran in 2.5 s against 2.9 s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_price_key(minute: Column, price: Column) -> Column:
    """A struct that orders like the pair (minute, price)."""
    return F.struct(minute.alias("minute"), price.alias("price"))
