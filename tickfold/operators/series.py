"""Per-security daily series: rollups, rolling measures and recursive averages.

Every operator here starts from the daily rows of ``daily_ohlcv`` (one row
per security and trading day), never from raw bars, so the only shuffle of
bar-sized data is the map-side-combined daily aggregate.  Windows partition
by security; a partition holds at most one row per trading day of one
security, a size bounded by the calendar rather than by trading activity.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.functions.numeric import ROUND_SQL, percent_change, round_half_even
from tickfold.operators.daily import DAILY_OHLCV_SQL, daily_ohlcv
from tickfold.sources.tables import read_bars


def _by_security(order: str = "Date") -> Window:
    return Window.partitionBy("ISIN").orderBy(order)


def close_to_close_change(daily: DataFrame) -> DataFrame:
    """Percent change of each close against the security's previous close, rounded."""
    prev = F.lag("close").over(_by_security())
    d = daily.select("ISIN", "Date", "close", prev.alias("prev_close"))
    return d.select(
        "ISIN",
        "Date",
        round_half_even("close").alias("closing_price_eur"),
        round_half_even("prev_close").alias("prev_closing_price_eur"),
        round_half_even(percent_change("close", "prev_close")).alias("change_close_pct"),
    )


def _rollup(daily: DataFrame, period: F.Column, period_name: str) -> DataFrame:
    return (
        daily.withColumn(period_name, period)
        .groupBy("ISIN", period_name)
        .agg(
            F.min_by("open", "Date").alias("open"),
            F.max_by("close", "Date").alias("close"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).cast("int").alias("trading_days"),
        )
    )


def weekly_ohlcv(daily: DataFrame) -> DataFrame:
    """ISO-week (Monday start) open, close, low, high, volume and trading days."""
    return _rollup(daily, F.date_trunc("week", "Date").cast("date"), "week_start")


def monthly_ohlcv(daily: DataFrame) -> DataFrame:
    """Calendar-month open, close, low, high, volume and trading days."""
    return _rollup(daily, F.trunc("Date", "month"), "month_start")


def rolling_avg_close(daily: DataFrame, days: int = 20) -> DataFrame:
    """Mean close over the row and the security's previous ``days - 1`` rows."""
    w = _by_security().rowsBetween(-(days - 1), 0)
    return daily.select(
        "ISIN",
        "Date",
        F.col("close").alias("closing_price_eur"),
        F.avg("close").over(w).alias(f"avg_close_{days}d"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_days"),
    )


def open_changes(daily: DataFrame) -> DataFrame:
    """Unrounded day-over-day open change of each daily row (the report's change)."""
    prev = F.lag("open").over(_by_security())
    return daily.select("ISIN", "Date", percent_change(F.col("open"), prev).alias("change"))


def rolling_volatility(daily: DataFrame, days: int = 20) -> DataFrame:
    """Sample standard deviation of the open changes over a ``days``-row window."""
    w = _by_security().rowsBetween(-(days - 1), 0)
    return open_changes(daily).select(
        "ISIN",
        "Date",
        F.stddev_samp("change").over(w).alias(f"volatility_{days}d"),
        F.count("change").over(w).cast("int").alias("changes_used"),
    )


def cumulative_volume_ytd(daily: DataFrame) -> DataFrame:
    """Running traded volume of each security within each calendar year."""
    w = (
        Window.partitionBy("ISIN", F.year("Date"))
        .orderBy("Date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "ISIN",
        "Date",
        F.col("volume").alias("daily_traded_volume"),
        F.sum("volume").over(w).alias("volume_ytd"),
    )


def volume_anomalies(daily: DataFrame, lookback: int = 20, min_history: int = 10, factor: float = 5.0) -> DataFrame:
    """Security-days whose volume exceeds ``factor`` times the median of the previous days.

    The baseline is the median of the security's previous ``lookback`` daily
    volumes (mean of the middle two for an even count), null with fewer than
    ``min_history`` of them.  The window holds at most ``lookback`` values.
    """
    w = _by_security().rowsBetween(-lookback, -1)
    hist = F.array_sort(F.collect_list(F.col("volume").cast("double")).over(w))
    n = F.size(hist)
    median = (F.element_at(hist, F.floor((n - 1) / 2).cast("int") + 1) + F.element_at(hist, F.floor(n / 2).cast("int") + 1)) / 2
    d = daily.select(
        "ISIN",
        "Date",
        F.col("volume").alias("daily_traded_volume"),
        F.when(n >= min_history, median).alias("baseline"),
    )
    return d.where((F.col("baseline") > 0) & (F.col("daily_traded_volume") > F.lit(factor) * F.col("baseline"))).withColumn(
        "ratio", F.col("daily_traded_volume") / F.col("baseline")
    )


EMA_SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("opening_price_eur", T.DoubleType()),
        T.StructField("ema_open_20d", T.DoubleType()),
    ]
)


def _ema_over_sorted_rows(alpha: float):
    """Runs the recursion over rows sorted by (ISIN, Date), batch after batch.

    The last average is carried from one Arrow batch to the next, so a
    security may span batches; it restarts whenever the ISIN changes.
    """

    def run(batches):
        carried = pd.DataFrame({"ISIN": [], "open": []})
        for pdf in batches:
            if pdf.empty:
                continue
            # A security that goes on from the last batch starts at its last average.
            carried = carried[carried["ISIN"] == pdf["ISIN"].iloc[0]]
            rows = pd.concat([carried, pdf[["ISIN", "open"]]], ignore_index=True) if len(carried) else pdf.reset_index(drop=True)
            averages = rows.groupby("ISIN", sort=False, dropna=False)["open"].ewm(alpha=alpha, adjust=False).mean()
            ema = averages.droplevel(0).sort_index().to_numpy()
            carried = pd.DataFrame({"ISIN": [pdf["ISIN"].iloc[-1]], "open": [ema[-1]]})
            yield pd.DataFrame(
                {"ISIN": pdf["ISIN"], "Date": pdf["Date"], "opening_price_eur": pdf["open"], "ema_open_20d": ema[-len(pdf) :]}
            )

    return run


def ema_open(daily: DataFrame, span: int = 20) -> DataFrame:
    """Recursive exponential moving average of each security's daily open.

    ``alpha = 2 / (span + 1)``; the first row's average is its open and each
    later row adds ``alpha`` of its open to ``1 - alpha`` of the previous
    average.  The recursion has no closed form that stays finite over long
    histories, so it runs in Python over Arrow batches: daily rows are
    hash-partitioned by security and sorted by (ISIN, Date) within each
    partition, and one pass carries the average along.  A security's rows
    are one per trading day, so no partition holds more than the calendar
    allows per security.
    """
    alpha = 2.0 / (span + 1)
    ordered = daily.select("ISIN", "Date", "open").repartition("ISIN").sortWithinPartitions("ISIN", "Date")
    return ordered.mapInPandas(_ema_over_sorted_rows(alpha), EMA_SCHEMA)


def close_to_close_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Each day's close against the security's previous close, rounded."""
    return close_to_close_change(daily_ohlcv(read_bars(spark, root)))


def weekly_ohlcv_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly open, close, low, high, volume and trading days per security."""
    return weekly_ohlcv(daily_ohlcv(read_bars(spark, root)))


def monthly_ohlcv_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly open, close, low, high, volume and trading days per security."""
    return monthly_ohlcv(daily_ohlcv(read_bars(spark, root)))


def rolling_avg_close_20d_job(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-day moving average of each security's close."""
    return rolling_avg_close(daily_ohlcv(read_bars(spark, root)), 20)


def rolling_volatility_20d_job(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-day rolling volatility of each security's open changes."""
    return rolling_volatility(daily_ohlcv(read_bars(spark, root)), 20)


def cumulative_volume_ytd_job(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date traded volume per security and day."""
    return cumulative_volume_ytd(daily_ohlcv(read_bars(spark, root)))


def volume_anomaly_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Security-days whose volume exceeds five times the median of the previous 20 days."""
    return volume_anomalies(daily_ohlcv(read_bars(spark, root)))


def ema_open_20d_job(spark: SparkSession, root: str) -> DataFrame:
    """Exponential moving average (span 20) of each security's daily open."""
    return ema_open(daily_ohlcv(read_bars(spark, root)), 20)


# Reference queries (DuckDB) over the view ``bars``.
_DAILY = f"WITH daily AS ({DAILY_OHLCV_SQL})"

CLOSE_TO_CLOSE_CHANGE_SQL = f"""{_DAILY},
c AS (SELECT ISIN, Date, close, lag(close) OVER (PARTITION BY ISIN ORDER BY Date) AS prev FROM daily)
SELECT ISIN, Date, {ROUND_SQL.format(x="close")} AS closing_price_eur,
       {ROUND_SQL.format(x="prev")} AS prev_closing_price_eur,
       {ROUND_SQL.format(x="(close - prev) / nullif(prev, 0) * 100")} AS change_close_pct
FROM c
"""

_ROLLUP_SQL = """{daily}
SELECT ISIN, {period} AS {name},
       first(open ORDER BY Date) AS open, first(close ORDER BY Date DESC) AS close,
       min(low) AS low, max(high) AS high, sum(volume)::BIGINT AS volume, count(*)::INTEGER AS trading_days
FROM daily GROUP BY ISIN, {period}
"""

WEEKLY_OHLCV_SQL = _ROLLUP_SQL.format(daily=_DAILY, period="date_trunc('week', Date)::DATE", name="week_start")
MONTHLY_OHLCV_SQL = _ROLLUP_SQL.format(daily=_DAILY, period="date_trunc('month', Date)::DATE", name="month_start")

ROLLING_AVG_CLOSE_20D_SQL = f"""{_DAILY}
SELECT ISIN, Date, close AS closing_price_eur,
       avg(close) OVER w AS avg_close_20d, (count(*) OVER w)::INTEGER AS window_days
FROM daily WINDOW w AS (PARTITION BY ISIN ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ROLLING_VOLATILITY_20D_SQL = f"""{_DAILY},
c AS (SELECT ISIN, Date, (open - lag(open) OVER (PARTITION BY ISIN ORDER BY Date))
              / nullif(lag(open) OVER (PARTITION BY ISIN ORDER BY Date), 0) * 100 AS change FROM daily)
SELECT ISIN, Date, stddev_samp(change) OVER w AS volatility_20d, (count(change) OVER w)::INTEGER AS changes_used
FROM c WINDOW w AS (PARTITION BY ISIN ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_VOLUME_YTD_SQL = f"""{_DAILY}
SELECT ISIN, Date, volume AS daily_traded_volume,
       (sum(volume) OVER (PARTITION BY ISIN, year(Date) ORDER BY Date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS volume_ytd
FROM daily
"""

VOLUME_ANOMALY_FLAGS_SQL = f"""{_DAILY},
b AS (SELECT ISIN, Date, volume,
             median(volume::DOUBLE) OVER w AS med, count(*) OVER w AS n
      FROM daily WINDOW w AS (PARTITION BY ISIN ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
f AS (SELECT ISIN, Date, volume AS daily_traded_volume, CASE WHEN n >= 10 THEN med END AS baseline FROM b)
SELECT *, daily_traded_volume / baseline AS ratio FROM f
WHERE baseline > 0 AND daily_traded_volume > 5 * baseline
"""

EMA_OPEN_20D_SQL = f"""WITH RECURSIVE daily AS ({DAILY_OHLCV_SQL}),
r AS (SELECT ISIN, Date, open, row_number() OVER (PARTITION BY ISIN ORDER BY Date) AS rn FROM daily),
e AS (SELECT ISIN, Date, open, rn, open AS ema FROM r WHERE rn = 1
      UNION ALL
      SELECT r.ISIN, r.Date, r.open, r.rn, (2.0::DOUBLE / 21) * r.open + (1.0::DOUBLE - 2.0::DOUBLE / 21) * e.ema
      FROM r JOIN e ON r.ISIN = e.ISIN AND r.rn = e.rn + 1)
SELECT ISIN, Date, open AS opening_price_eur, ema AS ema_open_20d FROM e
"""
