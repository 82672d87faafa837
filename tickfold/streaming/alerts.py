"""Price alerts kept up to date by a stream: a security's first large move of a day.

An alert compares the bars of a day with the close of the day before, and
either may change while late bars arrive.  So the stream keeps the distinct
prices of each security and day with their minutes: repeated bars add nothing,
and parts of a day merge in any order.  ``price_alerts`` reads the alerts off
these days, so an alert that late bars overturn is corrected or gone at the
next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.numeric import percent_change, round_half_even
from tickfold.functions.timecols import event_time
from tickfold.operators.daily import DAY, MINUTE, complete_bars


def price_days(bars: DataFrame) -> DataFrame:
    """A stream with one row for each security and day that got bars: its distinct prices by minute so far."""
    price = F.struct(F.col(MINUTE).alias("minute"), F.col("EndPrice").alias("price"))
    return complete_bars(bars).groupBy("ISIN", F.col(DAY).alias("Date")).agg(F.collect_set(price).alias("prices"))


def price_alerts(days: DataFrame, percent: float = 5.0) -> DataFrame:
    """The first bar of each security and day that is ``percent`` or more away from the previous close.

    Within that minute the largest move counts, then the highest price.  The
    previous close is that of the security's last earlier day with bars; days
    without one, or with one of 0 or less, have no alert.
    """
    previous = F.lag("close").over(Window.partitionBy("ISIN").orderBy("Date"))
    days = days.withColumn("close", F.array_max("prices")["price"])
    days = days.withColumn("previous_close", previous).where("previous_close > 0")

    def candidate(bar: F.Column) -> F.Column:  # the least one is the alert
        move = round_half_even(percent_change(bar["price"], "previous_close"))
        return F.struct(bar["minute"].alias("minute"), (-F.abs(move)).alias("size"), (-bar["price"]).alias("price"), move.alias("move"))

    moves = F.filter(F.transform("prices", candidate), lambda bar: bar["size"] <= -percent)
    return days.withColumn("alert", F.array_min(moves)).where("alert is not null").select(
        "ISIN",
        "Date",
        event_time("Date", "alert.minute").alias("alert_at"),
        (-F.col("alert.price")).alias("price"),
        "previous_close",
        F.col("alert.move").alias("move_pct"),
    )
