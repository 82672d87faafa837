"""Security profiles: activity spans, inactivity, gaps, dense series and reference data.

Market days (days on which any security has a complete bar) are one row per
calendar day, a table whose size is bounded by the calendar; it is the only
table broadcast here.  Per-security windows run on rows already reduced to
at most one per security and day (a few more for ticker history), so a very active security never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions.cleaning import TEXT_PRESENT_SQL, text_present
from tickfold.functions.timecols import DATE_SQL, MINUTE_SQL, minute_of_day, parse_date
from tickfold.operators.daily import COMPLETE_BARS_SQL, DAILY_OHLCV_SQL, DAY, complete_bars, daily_ohlcv
from tickfold.session import checkpointed
from tickfold.sources.tables import read_bars


def trading_days(bars: DataFrame) -> DataFrame:
    """Distinct (ISIN, Date) pairs with at least one complete bar."""
    return complete_bars(bars).select("ISIN", F.col(DAY).alias("Date")).distinct()


def market_days(days: DataFrame) -> DataFrame:
    """Dates of ``days`` (any table with a Date column), numbered 1.. in order, with their count.

    One row per calendar day with trading: a table bounded by the calendar,
    numbered in a single ordered window and safe to broadcast.
    """
    dates = days.select("Date").distinct()
    everything = Window.partitionBy()
    return dates.withColumn("day_index", F.row_number().over(Window.orderBy("Date"))).withColumn(
        "n_days", F.count(F.lit(1)).over(everything)
    )


def activity_span(bars: DataFrame) -> DataFrame:
    """First and last day, days traded, bars, volume and distinct ids per security."""
    per_day = (
        complete_bars(bars)
        .groupBy("ISIN", DAY, "SecurityID")
        .agg(F.count(F.lit(1)).alias("bars"), F.sum("TradedVolume").alias("volume"))
    )
    return per_day.groupBy("ISIN").agg(
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
        F.count_distinct(DAY).alias("trading_days"),
        F.sum("bars").alias("bars"),
        F.sum("volume").alias("total_volume"),
        F.count_distinct("SecurityID").alias("security_ids"),
    )


def stale_securities(bars: DataFrame, min_inactive: int = 10) -> DataFrame:
    """Securities with no complete bar on the last ``min_inactive`` market days.

    Both the last day per security and the market days come from one
    security-day table, written once to the checkpoint folder, so the bars
    are scanned once.
    """
    traded = checkpointed(trading_days(bars))
    last = traded.groupBy("ISIN").agg(F.max("Date").alias("last_date"))
    days = market_days(traded)
    return (
        last.join(F.broadcast(days), last["last_date"] == days["Date"])
        .select("ISIN", "last_date", (F.col("n_days") - F.col("day_index")).cast("bigint").alias("days_inactive"))
        .where(F.col("days_inactive") >= min_inactive)
    )


def security_gaps(bars: DataFrame) -> DataFrame:
    """Runs of market days without trading between a security's first and last day.

    The security-day table is written once to the checkpoint folder and
    read by both the market-day numbering and the gap search.
    """
    traded = checkpointed(trading_days(bars))
    days = market_days(traded)
    idx = traded.join(F.broadcast(days.select("Date", "day_index")), "Date")
    prev = F.lag("day_index").over(Window.partitionBy("ISIN").orderBy("day_index"))
    gaps = (
        idx.select("ISIN", "day_index", prev.alias("prev_index"))
        .where(F.col("day_index") - F.col("prev_index") > 1)
        .select(
            "ISIN",
            (F.col("prev_index") + 1).alias("start_index"),
            (F.col("day_index") - 1).alias("end_index"),
            (F.col("day_index") - F.col("prev_index") - 1).cast("bigint").alias("missing_days"),
        )
    )
    starts = F.broadcast(days.select(F.col("day_index").alias("start_index"), F.col("Date").alias("gap_start")))
    ends = F.broadcast(days.select(F.col("day_index").alias("end_index"), F.col("Date").alias("gap_end")))
    return gaps.join(starts, "start_index").join(ends, "end_index").select("ISIN", "gap_start", "gap_end", "missing_days")


def forward_filled_closes(bars: DataFrame) -> DataFrame:
    """A close for every market day of each security's life, carried over idle days.

    The daily closes are written once to the checkpoint folder, so the bars
    are read and reduced once for all that follows.
    """
    daily = checkpointed(daily_ohlcv(bars).select("ISIN", "Date", "close"))
    days = market_days(daily)
    daily = daily.join(F.broadcast(days.select("Date", "day_index")), "Date")
    grid = (
        daily.groupBy("ISIN")
        .agg(F.min("day_index").alias("lo"), F.max("day_index").alias("hi"))
        .select("ISIN", F.explode(F.sequence("lo", "hi")).alias("day_index"))
    )
    w = Window.partitionBy("ISIN").orderBy("day_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(daily.drop("Date"), ["ISIN", "day_index"], "left").select(
        "ISIN",
        "day_index",
        F.last("close", ignorenulls=True).over(w).alias("closing_price_eur"),
        F.col("close").isNull().alias("is_filled"),
    )
    return filled.join(F.broadcast(days.select("Date", "day_index")), "day_index").select(
        "ISIN", "Date", "closing_price_eur", "is_filled"
    )


MASTER_ATTRIBUTES = ("Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID")


def security_master(bars: DataFrame) -> DataFrame:
    """The latest present value of each reference attribute of each security.

    Latest means latest date, then latest minute of day; a tie goes to the
    greatest value.  Text is present when it is not null, empty or a
    missing-value token; values are returned exactly as delivered.
    """
    day = F.coalesce(F.unix_date(parse_date("Date")).cast("long"), F.lit(-(1 << 31)))
    latest = F.max(day * 10_000 + F.coalesce(minute_of_day("Time"), F.lit(-1))).alias("_latest")
    # Few combinations of values are left of all bars, found without sorting these.
    seen = bars.groupBy("ISIN", *MASTER_ATTRIBUTES).agg(latest)
    aggs = []
    for a in MASTER_ATTRIBUTES:
        present = F.col(a).isNotNull() if a == "SecurityID" else text_present(a)
        aggs.append(F.max(F.when(present, F.struct("_latest", F.col(a).alias("v")))).getField("v").alias(a))
    return seen.groupBy("ISIN").agg(*aggs)


def mnemonic_history(bars: DataFrame) -> DataFrame:
    """One period per run of the same ticker in each security's time-ordered lines.

    Each day is first reduced to the starts of its own runs, nearly always
    one.  Runs of neighbouring days are then joined in a window with one row
    per security and day, and a few more on days with several tickers.
    """
    minute = F.struct(minute_of_day("Time").alias("m"), "Mnemonic")
    days = (
        bars.where(text_present("Mnemonic"))
        .groupBy("ISIN", parse_date("Date").alias("d"))
        .agg(F.sort_array(F.collect_set(minute)).alias("lines"))
    )
    starts = F.filter("lines", lambda line, i: ~line.Mnemonic.eqNullSafe(F.get("lines", i - 1).Mnemonic))
    lines = days.select("ISIN", "d", F.inline(starts))
    w = Window.partitionBy("ISIN").orderBy("d", "m", "Mnemonic")
    prev = F.lag("Mnemonic").over(w)
    starts = lines.withColumn("new_run", F.when(prev.isNull() | (prev != F.col("Mnemonic")), 1).otherwise(0))
    runs = starts.withColumn(
        "run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    periods = runs.groupBy("ISIN", "run").agg(
        F.first("Mnemonic").alias("Mnemonic"), F.min("d").alias("valid_from"), F.max("d").alias("valid_to")
    )
    last_run = F.max("run").over(Window.partitionBy("ISIN"))
    return periods.select(
        "ISIN", "Mnemonic", "valid_from", "valid_to", (F.col("run") == last_run).alias("is_current")
    )


def security_activity_span_job(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, days traded, bars, volume and ids per security."""
    return activity_span(read_bars(spark, root))


def stale_securities_job(spark: SparkSession, root: str) -> DataFrame:
    """Securities without a complete bar on the last ten market days."""
    return stale_securities(read_bars(spark, root))


def security_gap_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of market days without trading inside each security's life."""
    return security_gaps(read_bars(spark, root))


def forward_filled_closes_job(spark: SparkSession, root: str) -> DataFrame:
    """A close for every market day of each security's life."""
    return forward_filled_closes(read_bars(spark, root))


def security_master_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest ticker, name, type, currency and id of each security."""
    return security_master(read_bars(spark, root))


def mnemonic_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods of each security's ticker over time."""
    return mnemonic_history(read_bars(spark, root))


# Reference queries (DuckDB) over the view ``bars``.
_MARKET_DAYS = f"""cb AS ({COMPLETE_BARS_SQL}),
md AS (SELECT Date, row_number() OVER (ORDER BY Date) AS day_index, count(*) OVER () AS n_days
       FROM (SELECT DISTINCT _day AS Date FROM cb))"""

SECURITY_ACTIVITY_SPAN_SQL = f"""WITH cb AS ({COMPLETE_BARS_SQL})
SELECT ISIN, min(_day) AS first_date, max(_day) AS last_date, count(DISTINCT _day)::BIGINT AS trading_days,
       count(*)::BIGINT AS bars, sum(TradedVolume)::BIGINT AS total_volume,
       count(DISTINCT SecurityID)::BIGINT AS security_ids
FROM cb GROUP BY ISIN
"""

STALE_SECURITIES_SQL = f"""WITH {_MARKET_DAYS},
l AS (SELECT ISIN, max(_day) AS last_date FROM cb GROUP BY ISIN)
SELECT ISIN, last_date, (n_days - day_index)::BIGINT AS days_inactive
FROM l JOIN md ON l.last_date = md.Date WHERE n_days - day_index >= 10
"""

SECURITY_GAP_DAYS_SQL = f"""WITH {_MARKET_DAYS},
t AS (SELECT DISTINCT ISIN, _day AS Date FROM cb),
i AS (SELECT ISIN, day_index, lag(day_index) OVER (PARTITION BY ISIN ORDER BY day_index) AS prev_index
      FROM t JOIN md USING (Date))
SELECT ISIN, s.Date AS gap_start, e.Date AS gap_end, (i.day_index - prev_index - 1)::BIGINT AS missing_days
FROM i JOIN md s ON s.day_index = i.prev_index + 1 JOIN md e ON e.day_index = i.day_index - 1
WHERE i.day_index - prev_index > 1
"""

FORWARD_FILLED_CLOSES_SQL = f"""WITH {_MARKET_DAYS},
daily AS (SELECT d.ISIN, d.Date, d.close, md.day_index FROM ({DAILY_OHLCV_SQL}) d JOIN md USING (Date)),
span AS (SELECT ISIN, min(day_index) AS lo, max(day_index) AS hi FROM daily GROUP BY ISIN),
grid AS (SELECT span.ISIN, md.day_index, md.Date FROM span JOIN md ON md.day_index BETWEEN span.lo AND span.hi)
SELECT g.ISIN, g.Date,
       last_value(d.close IGNORE NULLS) OVER (PARTITION BY g.ISIN ORDER BY g.day_index
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_price_eur,
       d.close IS NULL AS is_filled
FROM grid g LEFT JOIN daily d ON d.ISIN = g.ISIN AND d.day_index = g.day_index
"""


def _latest_sql(a: str) -> str:
    present = f"{a} IS NOT NULL" if a == "SecurityID" else TEXT_PRESENT_SQL(a)
    return f"first({a} ORDER BY _d DESC NULLS LAST, _m DESC NULLS LAST, {a} DESC) FILTER (WHERE {present}) AS {a}"


SECURITY_MASTER_LATEST_SQL = (
    "SELECT ISIN, "
    + ", ".join(_latest_sql(a) for a in MASTER_ATTRIBUTES)
    + f" FROM (SELECT *, {DATE_SQL.format(d='Date')} AS _d, {MINUTE_SQL.format(t='Time')} AS _m FROM bars) GROUP BY ISIN"
)

MNEMONIC_HISTORY_SQL = f"""WITH l AS (
  SELECT DISTINCT ISIN, {DATE_SQL.format(d='Date')} AS d, {MINUTE_SQL.format(t='Time')} AS m, Mnemonic
  FROM bars WHERE {TEXT_PRESENT_SQL('Mnemonic')}),
s AS (SELECT *, CASE WHEN lag(Mnemonic) OVER w IS NULL OR lag(Mnemonic) OVER w <> Mnemonic THEN 1 ELSE 0 END AS new_run
      FROM l WINDOW w AS (PARTITION BY ISIN ORDER BY d, m, Mnemonic)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY ISIN ORDER BY d, m, Mnemonic
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
p AS (SELECT ISIN, run, first(Mnemonic) AS Mnemonic, min(d) AS valid_from, max(d) AS valid_to FROM r GROUP BY ISIN, run)
SELECT ISIN, Mnemonic, valid_from, valid_to, run = max(run) OVER (PARTITION BY ISIN) AS is_current FROM p
"""
