"""The daily report: one row per security and day from intraday bars.

Plan shape: scan -> filter to complete bars -> partial hash aggregate on
(ISIN, day) -> shuffle -> final aggregate -> shuffle on ISIN -> sort within
partitions -> previous-open window -> cutoff filter.  The first shuffle moves
per-partition partial aggregates, not bars, so a security holding a large
share of all bars is reduced on the map side before anything moves.  The
second shuffle moves one row per security and day; a window partition
holds at most one row per trading day of one security.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions.cleaning import COMPLETE_BAR_SQL, is_complete, values_present
from tickfold.functions.numeric import ROUND_SQL, percent_change, round_half_even
from tickfold.functions.ordering import minute_price_key
from tickfold.functions.timecols import DATE_SQL, MINUTE_SQL, minute_of_day, parse_date
from tickfold.schema import DEFAULT_BARS, DEFAULT_REPORT, FIRST_REPORT_DATE, BarColumns, ReportNames
from tickfold.sources.tables import read_bars

DAY = "_day"
MINUTE = "_minute"


def complete_bars(bars: DataFrame, cols: BarColumns = DEFAULT_BARS) -> DataFrame:
    """Bars whose projected columns all hold values, with the parsed day and minute.

    Adds ``_day`` (date) and ``_minute`` (minute of day); every other column
    is kept so later steps can still read it.  The day and minute come out
    of a one-row generator: a filter on a plain projection would be pushed
    below it with the parse inlined, computing it twice per bar, while a
    filter cannot cross a generator.  The cheap presence checks still run
    first, below the generator.
    """
    parsed = bars.select(
        "*",
        F.inline(F.array(F.struct(parse_date(cols.date).alias(DAY), minute_of_day(cols.time).alias(MINUTE)))),
    )
    return parsed.where(values_present(cols) & F.col(DAY).isNotNull() & F.col(MINUTE).isNotNull())


def open_price(cols: BarColumns = DEFAULT_BARS) -> Column:
    """Start price of the earliest bar; the lowest start price wins a tie on time."""
    return F.min_by(cols.start, minute_price_key(F.col(MINUTE), F.col(cols.start)))


def close_price(cols: BarColumns = DEFAULT_BARS) -> Column:
    """End price of the latest bar; the highest end price wins a tie on time."""
    return F.max_by(cols.end, minute_price_key(F.col(MINUTE), F.col(cols.end)))


def daily_ohlcv(bars: DataFrame, cols: BarColumns = DEFAULT_BARS) -> DataFrame:
    """Open, close, low, high, volume and bar count per security and day.

    Repeated lines are counted like any other line; values are unrounded.
    Columns: ISIN, Date (date), open, close, low, high, volume, bars.
    """
    return (
        complete_bars(bars, cols)
        .groupBy(F.col(cols.isin), F.col(DAY))
        .agg(
            open_price(cols).alias("open"),
            close_price(cols).alias("close"),
            F.min(cols.low).alias("low"),
            F.max(cols.high).alias("high"),
            F.sum(cols.volume).alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
        .withColumnRenamed(DAY, cols.date)
    )


def with_previous_open(daily: DataFrame, cols: BarColumns = DEFAULT_BARS) -> DataFrame:
    """Adds ``prev_open``: the open of the security's previous row, whatever the gap."""
    w = Window.partitionBy(cols.isin).orderBy(cols.date)
    return daily.withColumn("prev_open", F.lag("open").over(w))


def report_from_daily(
    daily: DataFrame,
    cutoff: str | dt.date | None = None,
    cols: BarColumns = DEFAULT_BARS,
    names: ReportNames = DEFAULT_REPORT,
) -> DataFrame:
    """The published report from daily rows.

    The change compares each day's open with the previous row's open (the
    report's historical definition, kept under its historical name).  All
    prices and the change are rounded after the change is computed; rows
    before ``cutoff`` (the look-back day) are dropped last.
    """
    d = with_previous_open(daily, cols)
    out = d.select(
        F.col(cols.isin),
        F.col(cols.date),
        round_half_even("open").alias(names.open),
        round_half_even("close").alias(names.close),
        round_half_even("low").alias(names.low),
        round_half_even("high").alias(names.high),
        F.col("volume").alias(names.volume),
        round_half_even(percent_change("open", "prev_open")).alias(names.change),
    )
    if cutoff is not None:
        out = out.where(F.col(cols.date) >= F.lit(cutoff).cast("date"))
    return out


def daily_report(
    bars: DataFrame,
    cutoff: str | dt.date | None = FIRST_REPORT_DATE,
    cols: BarColumns = DEFAULT_BARS,
    names: ReportNames = DEFAULT_REPORT,
) -> DataFrame:
    """The daily report of a set of bars, from ``cutoff`` on.

    Columns: ISIN, Date, opening_price_eur, closing_price_eur,
    minimum_price_eur, maximum_price_eur, daily_traded_volume,
    change_prev_closing_pct.  An empty input gives an empty report with the
    same schema.
    """
    return report_from_daily(daily_ohlcv(bars, cols), cutoff, cols, names)


def daily_ohlcv_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV of every bar in the data folder, all dates, unrounded."""
    return daily_ohlcv(read_bars(spark, root))


def daily_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily report over every bar of the data folder, from the first report date."""
    return daily_report(read_bars(spark, root), FIRST_REPORT_DATE)


# Reference queries (DuckDB) over the view ``bars``.
def complete_bars_sql(source: str = "bars") -> str:
    return f"""
SELECT *, {DATE_SQL.format(d="Date")} AS _day, {MINUTE_SQL.format(t="Time")} AS _minute
FROM {source} WHERE {COMPLETE_BAR_SQL}
"""


def daily_ohlcv_sql(source: str = "bars") -> str:
    return f"""
SELECT ISIN, _day AS Date,
       first(StartPrice ORDER BY _minute ASC, StartPrice ASC) AS open,
       first(EndPrice ORDER BY _minute DESC, EndPrice DESC) AS close,
       min(MinPrice) AS low, max(MaxPrice) AS high,
       sum(TradedVolume)::BIGINT AS volume, count(*)::BIGINT AS bars
FROM ({complete_bars_sql(source)}) GROUP BY ISIN, _day
"""


def daily_report_sql(source: str = "bars", cutoff: str = f"DATE '{FIRST_REPORT_DATE}'", prelude: str = "") -> str:
    """The daily report of ``source`` from ``cutoff`` on; ``prelude`` adds CTEs before it."""
    return f"""WITH {prelude} d AS ({daily_ohlcv_sql(source)}),
c AS (SELECT *, lag(open) OVER (PARTITION BY ISIN ORDER BY Date) AS prev_open FROM d)
SELECT ISIN, Date,
       {ROUND_SQL.format(x="open")} AS opening_price_eur,
       {ROUND_SQL.format(x="close")} AS closing_price_eur,
       {ROUND_SQL.format(x="low")} AS minimum_price_eur,
       {ROUND_SQL.format(x="high")} AS maximum_price_eur,
       volume AS daily_traded_volume,
       {ROUND_SQL.format(x="(open - prev_open) / nullif(prev_open, 0) * 100")} AS change_prev_closing_pct
FROM c WHERE Date >= {cutoff}
"""


COMPLETE_BARS_SQL = complete_bars_sql()
DAILY_OHLCV_SQL = daily_ohlcv_sql()
DAILY_REPORT_SQL = daily_report_sql()


# Single steps of the report, each over all bars of a data folder.
def projected_complete_bars(bars: DataFrame, cols: BarColumns = DEFAULT_BARS) -> DataFrame:
    """The projected columns of complete bars, text as stored."""
    return bars.where(is_complete(cols)).select(*cols.projected)


def renamed_measures(daily: DataFrame, names: ReportNames = DEFAULT_REPORT) -> DataFrame:
    """Daily rows with the measures under their report names, unrounded."""
    return daily.select(
        "ISIN",
        "Date",
        F.col("open").alias(names.open),
        F.col("close").alias(names.close),
        F.col("low").alias(names.low),
        F.col("high").alias(names.high),
        F.col("volume").alias(names.volume),
    )


def rounded_measures(daily: DataFrame) -> DataFrame:
    """Daily prices rounded half-even to two decimals."""
    return daily.select(
        "ISIN",
        "Date",
        *[round_half_even(c).alias(c) for c in ("open", "close", "low", "high")],
        "volume",
    )


def project_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """The report's projected columns of every complete bar."""
    return projected_complete_bars(read_bars(spark, root))


def opening_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Opening price per security and day."""
    return daily_ohlcv(read_bars(spark, root)).select("ISIN", "Date", "open")


def closing_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Closing price per security and day."""
    return daily_ohlcv(read_bars(spark, root)).select("ISIN", "Date", "close")


def previous_open_job(spark: SparkSession, root: str) -> DataFrame:
    """Each day's open beside the security's previous open."""
    return with_previous_open(daily_ohlcv(read_bars(spark, root))).select("ISIN", "Date", "open", "prev_open")


def percent_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded change of each day's open against the previous open."""
    d = with_previous_open(daily_ohlcv(read_bars(spark, root)))
    return d.select("ISIN", "Date", percent_change("open", "prev_open").alias("change"))


def rename_measures_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures under their report names, unrounded."""
    return renamed_measures(daily_ohlcv(read_bars(spark, root)))


def round_measures_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices rounded half-even to two decimals."""
    return rounded_measures(daily_ohlcv(read_bars(spark, root)))


def report_order_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily report ordered by security and date."""
    return daily_report(read_bars(spark, root)).orderBy("ISIN", "Date")


def empty_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The report of a selection without bars: no rows, the report's columns."""
    bars = read_bars(spark, root)
    return daily_report(bars.where(F.col("Date") < F.lit("0000")))


PROJECT_COLUMNS_SQL = f"SELECT {', '.join(DEFAULT_BARS.projected)} FROM bars WHERE {COMPLETE_BAR_SQL}"
OPENING_PRICE_SQL = f"SELECT ISIN, Date, open FROM ({DAILY_OHLCV_SQL})"
CLOSING_PRICE_SQL = f"SELECT ISIN, Date, close FROM ({DAILY_OHLCV_SQL})"
PREVIOUS_OPEN_SQL = (
    f"SELECT ISIN, Date, open, lag(open) OVER (PARTITION BY ISIN ORDER BY Date) AS prev_open FROM ({DAILY_OHLCV_SQL})"
)
PERCENT_CHANGE_SQL = f"SELECT ISIN, Date, (open - prev_open) / nullif(prev_open, 0) * 100 AS change FROM ({PREVIOUS_OPEN_SQL})"
RENAME_MEASURES_SQL = f"""
SELECT ISIN, Date, open AS opening_price_eur, close AS closing_price_eur, low AS minimum_price_eur,
       high AS maximum_price_eur, volume AS daily_traded_volume FROM ({DAILY_OHLCV_SQL})
"""
ROUND_MEASURES_SQL = f"""
SELECT ISIN, Date, {ROUND_SQL.format(x="open")} AS open, {ROUND_SQL.format(x="close")} AS close,
       {ROUND_SQL.format(x="low")} AS low, {ROUND_SQL.format(x="high")} AS high, volume FROM ({DAILY_OHLCV_SQL})
"""
REPORT_ORDER_SQL = f"SELECT * FROM ({DAILY_REPORT_SQL}) ORDER BY ISIN, Date"
EMPTY_REPORT_SQL = daily_report_sql(source="(SELECT * FROM bars WHERE Date < '0000')")
