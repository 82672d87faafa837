"""Bar history as an investor would have met it: past states of the report, and a trading rule tested on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions.ordering import minute_price_key
from tickfold.operators.daily import DAY, MINUTE, complete_bars, complete_bars_sql, daily_ohlcv
from tickfold.operators.series import MONTHLY_OHLCV_SQL, monthly_ohlcv
from tickfold.session import checkpointed
from tickfold.sources.tables import read_bar_files, read_bars

LEVEL_START = 100
LOOKBACK = 3  # months over which momentum is measured


def known_figures(bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Daily figures per security and day for each period in which they were the known ones.

    A bar is known from the moment its file landed (``landed_at``).  A row says
    what the bars known from ``known_from`` until before ``known_to`` (null:
    still) add up to.  Files that change no figure start no period.  Bars of
    files that aren't listed were never known; a file listed twice counts from
    its first landing.

    Bars are reduced to one row per security, day and file before they meet
    the list of files, and to one per landing moment before they are ordered.
    """
    landed = bar_files.groupBy(F.col("file_key").alias("source_key")).agg(F.min("landed_at").alias("known_from"))
    parts = [
        F.min(minute_price_key(F.col(MINUTE), F.col("StartPrice"))).alias("first"),
        F.max(minute_price_key(F.col(MINUTE), F.col("EndPrice"))).alias("last"),
        F.min("MinPrice").alias("low"),
        F.max("MaxPrice").alias("high"),
        F.sum("TradedVolume").alias("volume"),
    ]
    by_file = complete_bars(bars).groupBy("ISIN", F.col(DAY).alias("Date"), "source_key").agg(*parts)
    merged = {"first": F.min, "last": F.max, "low": F.min, "high": F.max, "volume": F.sum}
    by_moment = (
        by_file.join(landed, "source_key")
        .where("known_from is not null")
        .groupBy("ISIN", "Date", "known_from")
        .agg(*(merge(name).alias(name) for name, merge in merged.items()))
    )
    moments = Window.partitionBy("ISIN", "Date").orderBy("known_from")
    so_far = moments.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = by_moment.select("ISIN", "Date", "known_from", *(merge(name).over(so_far).alias(name) for name, merge in merged.items()))
    figures = F.struct(F.col("first.price").alias("open"), F.col("last.price").alias("close"), "low", "high", "volume")
    known = known.select("ISIN", "Date", "known_from", figures.alias("figures"))
    changed = known.withColumn("before", F.lag("figures").over(moments)).where("not figures <=> before")
    return changed.select("ISIN", "Date", "known_from", F.lead("known_from").over(moments).alias("known_to"), "figures.*")


def momentum_returns(monthly: DataFrame) -> DataFrame:
    """Monthly results of holding the tenth of the securities that rose most before.

    For a month, securities with a close in the month before and in the one
    three months earlier are eligible; the quotient of the two is their
    momentum.  A security returns 0 in a month without trading; a close of 0
    or less counts as none.  Months without an eligible security have no row.
    Levels start from 100 and multiply the mean returns.
    """
    number = (F.year("month_start") * 12 + F.month("month_start")).alias("month")
    closes = checkpointed(monthly.where("close > 0").select("ISIN", number, "close"))
    security = Window.partitionBy("ISIN").orderBy("month")
    at = lambda distance: F.max("close").over(security.rangeBetween(distance, distance))
    last = closes.agg(F.max("month").alias("last"))
    eligible = (
        closes.select("ISIN", (F.col("month") + 1).alias("month"), "close", at(-LOOKBACK).alias("base"), at(1).alias("next"))
        .where("base is not null")
        .join(F.broadcast(last), F.col("month") <= F.col("last"))  # a single row
        .select("ISIN", "month", (F.col("close") / F.col("base")).alias("momentum"), F.coalesce(F.col("next") / F.col("close") - 1, F.lit(0.0)).alias("gain"))
    )
    month = Window.partitionBy("month")
    place = F.row_number().over(month.orderBy(F.desc("momentum"), "ISIN"))
    ranked = eligible.select("ISIN", "month", "gain", (place <= F.ceil(F.count(F.lit(1)).over(month) / 10)).alias("held"))
    held_before = F.max("held").over(security.rangeBetween(-1, -1))
    results = (
        ranked.withColumn("bought", F.col("held") & ~F.coalesce(held_before, F.lit(False)))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("eligible"),
            F.count_if("held").alias("held"),
            F.count_if("bought").alias("bought"),
            F.avg(F.when(F.col("held"), F.col("gain"))).alias("strategy_return"),
            F.avg("gain").alias("market_return"),
        )
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    level = lambda name: (LEVEL_START * F.product(1 + F.col(name)).over(so_far))
    return results.select(
        F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)).alias("month_start"),
        "eligible",
        "held",
        "bought",
        "strategy_return",
        "market_return",
        level("strategy_return").alias("strategy_level"),
        level("market_return").alias("market_level"),
    )


def point_in_time_report_job(spark: SparkSession, root: str) -> DataFrame:
    """What the daily figures of each security were at any past moment."""
    return known_figures(read_bars(spark, root), read_bar_files(spark, root))


def momentum_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """A momentum rule held month by month, beside the whole market."""
    return momentum_returns(monthly_ohlcv(daily_ohlcv(read_bars(spark, root))))


POINT_IN_TIME_REPORT_SQL = f"""WITH b AS (SELECT c.*, f.landed_at FROM ({complete_bars_sql()}) c JOIN bar_files f ON f.file_key = c.source_key),
m AS (SELECT DISTINCT ISIN, _day, landed_at AS known_from FROM b),
k AS (SELECT m.ISIN, m._day AS Date, known_from,
             arg_min(StartPrice, (_minute, StartPrice)) AS open, arg_max(EndPrice, (_minute, EndPrice)) AS close,
             min(MinPrice) AS low, max(MaxPrice) AS high, sum(TradedVolume)::BIGINT AS volume
      FROM m JOIN b ON b.ISIN = m.ISIN AND b._day = m._day AND b.landed_at <= m.known_from GROUP BY ALL),
c AS (SELECT *, lag((open, close, low, high, volume)) OVER (PARTITION BY ISIN, Date ORDER BY known_from) AS before FROM k)
SELECT ISIN, Date, known_from, lead(known_from) OVER (PARTITION BY ISIN, Date ORDER BY known_from) AS known_to,
       open, close, low, high, volume
FROM c WHERE before IS NULL OR (open, close, low, high, volume) IS DISTINCT FROM before
"""

MOMENTUM_BACKTEST_SQL = f"""WITH c AS (SELECT ISIN, month_start, close FROM ({MONTHLY_OHLCV_SQL}) WHERE close > 0),
e AS (SELECT a.ISIN, (a.month_start + INTERVAL 1 MONTH)::DATE AS month_start, a.close / b.close AS momentum,
             coalesce(n.close / a.close - 1, 0) AS gain
      FROM c a JOIN c b ON b.ISIN = a.ISIN AND b.month_start = a.month_start - INTERVAL 3 MONTH
      LEFT JOIN c n ON n.ISIN = a.ISIN AND n.month_start = a.month_start + INTERVAL 1 MONTH),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum DESC, ISIN)
                <= ceil(count(*) OVER (PARTITION BY month_start) / 10) AS held
      FROM e WHERE month_start <= (SELECT max(month_start) FROM c)),
s AS (SELECT r.month_start, count(*)::BIGINT AS eligible, count(*) FILTER (WHERE r.held)::BIGINT AS held,
             count(*) FILTER (WHERE r.held AND NOT coalesce(p.held, false))::BIGINT AS bought,
             avg(r.gain) FILTER (WHERE r.held) AS strategy_return, avg(r.gain) AS market_return
      FROM r LEFT JOIN r p ON p.ISIN = r.ISIN AND p.month_start = r.month_start - INTERVAL 1 MONTH GROUP BY ALL)
SELECT *, 100 * product(1 + strategy_return) OVER w AS strategy_level, 100 * product(1 + market_return) OVER w AS market_level
FROM s WINDOW w AS (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
