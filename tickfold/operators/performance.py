"""How securities and the whole market did: worst losses and an equal-weighted index.

Both start from the daily rows, so windows hold one row for each trading day
of one security, or one for each market day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.operators.daily import DAILY_OHLCV_SQL, daily_ohlcv
from tickfold.operators.securities import FORWARD_FILLED_CLOSES_SQL, market_days
from tickfold.session import checkpointed
from tickfold.sources.tables import read_bars


def drawdowns(daily: DataFrame) -> DataFrame:
    """The deepest fall of each security's close from a peak before it.

    One row per security with a close above 0; lower closes are ignored.  Of
    equally deep falls the earliest counts, of equal peaks before it the
    latest.  ``recovery_date`` is the first later day that closes at the peak
    or above, null if there is none or the security never fell.

    One exchange by security serves the running peak, the search for the
    trough and that for the recovery.
    """
    security = Window.partitionBy("ISIN")
    so_far = security.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closes = daily.where("close > 0").select("ISIN", "Date", "close")
    peaks = closes.withColumn("peak", F.max(F.struct("close", "Date")).over(so_far))
    fall = F.struct((F.col("close") / F.col("peak.close") - 1).alias("depth"), "Date", "close", "peak")
    worst = peaks.withColumn("worst", F.min(fall).over(security))
    recovered = (F.col("worst.depth") < 0) & (F.col("Date") > F.col("worst.Date")) & (F.col("close") >= F.col("worst.peak.close"))
    return (
        worst.groupBy("ISIN")
        .agg(F.first("worst").alias("worst"), F.min(F.when(recovered, F.col("Date"))).alias("recovery_date"))
        .select(
            "ISIN",
            (F.col("worst.depth") * 100).alias("max_drawdown_pct"),
            F.col("worst.peak.Date").alias("peak_date"),
            F.col("worst.peak.close").alias("peak_close"),
            F.col("worst.Date").alias("trough_date"),
            F.col("worst.close").alias("trough_close"),
            "recovery_date",
        )
    )


def market_index(daily: DataFrame) -> DataFrame:
    """An equal-weighted index of all securities, 100 on the first market day.

    A security counts from the market day after its first trading day to its
    last one, with the return of its close; a day without trading returns 0.
    It doesn't count while its last close is 0 or less.  The level moves with
    the plain mean of the day's returns.

    Idle days need no rows of their own: each trading day says on which day
    the security begins and ceases to count, and a running sum over the market
    days turns that into numbers of securities.  So the work follows the
    trading, not securities times days.
    """
    daily = checkpointed(daily.select("ISIN", "Date", "close"))
    days = market_days(daily).select("Date", "day_index")
    by_security = Window.partitionBy("ISIN").orderBy("day_index")
    steps = daily.join(F.broadcast(days), "Date").select(  # one row per market day is broadcast
        "day_index",
        "close",
        F.lag("close").over(by_security).alias("before"),
        F.lag("day_index").over(by_security).alias("since"),
    )
    steps = steps.where("before > 0")
    up, down = (F.col("close") > F.col("before")).cast("long"), (F.col("close") < F.col("before")).cast("long")
    none = F.lit(0).cast("long")
    # Counted from the day after the last trading day to this one.
    begins = F.struct((F.col("since") + 1).alias("day_index"), F.lit(1).alias("change"), none.alias("up"), none.alias("down"), F.lit(0.0).alias("gain"))
    trades = F.struct("day_index", F.lit(0).alias("change"), up.alias("up"), down.alias("down"), (F.col("close") / F.col("before") - 1).alias("gain"))
    ceases = F.struct((F.col("day_index") + 1).alias("day_index"), F.lit(-1).alias("change"), none.alias("up"), none.alias("down"), F.lit(0.0).alias("gain"))
    changes = steps.select(F.inline(F.array(begins, trades, ceases))).groupBy("day_index")
    changes = changes.agg(*[F.sum(c).alias(c) for c in ("change", "up", "down", "gain")])
    market = Window.orderBy("day_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.join(changes, "day_index", "left").select(
        "Date",
        "day_index",
        F.coalesce(F.sum("change").over(market), none).alias("securities"),
        F.coalesce("up", none).alias("advancing"),
        F.coalesce("down", none).alias("declining"),
        F.coalesce("gain", F.lit(0.0)).alias("gain"),
    )
    factor = F.when(F.col("securities") > 0, 1 + F.col("gain") / F.col("securities")).otherwise(1.0)
    return counted.withColumn("factor", factor).select(
        "Date", "securities", "advancing", "declining", (100 * F.product("factor").over(market)).alias("index_level")
    )


def security_drawdowns_job(spark: SparkSession, root: str) -> DataFrame:
    """The worst loss a holder of each security could have suffered."""
    return drawdowns(daily_ohlcv(read_bars(spark, root)))


def market_index_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """The market's equal-weighted index and breadth on every market day."""
    return market_index(daily_ohlcv(read_bars(spark, root)))


# Reference queries (DuckDB) over the view ``bars``.
SECURITY_DRAWDOWNS_SQL = f"""WITH d AS (SELECT ISIN, Date, close FROM ({DAILY_OHLCV_SQL}) WHERE close > 0),
p AS (SELECT *, max(close) OVER (PARTITION BY ISIN ORDER BY Date) AS peak FROM d),
t AS (SELECT *, row_number() OVER (PARTITION BY ISIN ORDER BY close / peak - 1, Date) AS rank FROM p),
w AS (SELECT * FROM t WHERE rank = 1)
SELECT w.ISIN, (w.close / w.peak - 1) * 100 AS max_drawdown_pct,
       max(d.Date) FILTER (WHERE d.Date <= w.Date AND d.close = w.peak) AS peak_date, w.peak AS peak_close,
       w.Date AS trough_date, w.close AS trough_close,
       min(d.Date) FILTER (WHERE d.Date > w.Date AND d.close >= w.peak AND w.close < w.peak) AS recovery_date
FROM w JOIN d USING (ISIN) GROUP BY w.ISIN, w.Date, w.close, w.peak
"""

MARKET_INDEX_DAILY_SQL = f"""WITH f AS ({FORWARD_FILLED_CLOSES_SQL}),
m AS (SELECT Date, lag(Date) OVER (ORDER BY Date) AS day_before FROM (SELECT DISTINCT Date FROM f)),
r AS (SELECT f.Date, f.closing_price_eur AS close, b.closing_price_eur AS before
      FROM f JOIN m USING (Date) JOIN f b ON b.ISIN = f.ISIN AND b.Date = m.day_before WHERE b.closing_price_eur > 0),
g AS (SELECT m.Date, count(r.close)::BIGINT AS securities, count(*) FILTER (WHERE close > before)::BIGINT AS advancing,
             count(*) FILTER (WHERE close < before)::BIGINT AS declining, coalesce(avg(close / before - 1), 0) AS gain
      FROM m LEFT JOIN r USING (Date) GROUP BY m.Date)
SELECT Date, securities, advancing, declining,
       100 * product(1 + gain) OVER (ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM g
"""
