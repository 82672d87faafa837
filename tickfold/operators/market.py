"""Market-wide activity: daily totals, leaders, intraday profile, VWAP and sketches.

Aggregations over many bars per key (a day, a security type, a month) are
first reduced at a finer key that includes the security, with a map-side
partial aggregate, so that no single key ever ships raw bars through a
shuffle.  Distinct counts are taken on the reduced rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.operators.daily import COMPLETE_BARS_SQL, DAY, MINUTE, complete_bars, daily_ohlcv
from tickfold.sources.tables import read_bars

COUNTERS = 2000  # volumes that a task keeps in the search for the largest: errors stay below 0.05% of the total


def market_daily_totals(bars: DataFrame) -> DataFrame:
    """Securities traded, complete bars, volume and trades per day."""
    per_security = (
        complete_bars(bars)
        .groupBy(DAY, "ISIN")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.sum("TradedVolume").alias("volume"),
            F.sum("NumberOfTrades").alias("trades"),
            F.count_if(F.col("NumberOfTrades").isNull()).alias("trades_missing"),
        )
    )
    return (
        per_security.groupBy(DAY)
        .agg(
            F.count(F.lit(1)).alias("securities"),
            F.sum("bars").alias("bars"),
            F.sum("volume").alias("volume"),
            F.coalesce(F.sum("trades"), F.lit(0).cast("bigint")).alias("trades"),
            F.sum("trades_missing").alias("trades_missing"),
        )
        .withColumnRenamed(DAY, "Date")
    )


def most_traded_daily(daily: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` securities by volume of each day and their share of the day's volume.

    Ranking uses a row-number filter, which Spark turns into a per-partition
    group limit ahead of the shuffle; the day totals are one row per day.
    """
    w = Window.partitionBy("Date").orderBy(F.col("volume").desc(), F.col("ISIN").asc())
    ranked = daily.select("Date", "ISIN", "volume", F.row_number().over(w).alias("rank")).where(F.col("rank") <= top)
    totals = daily.groupBy("Date").agg(F.sum("volume").alias("day_volume"))
    return ranked.join(F.broadcast(totals), "Date").select(
        "Date",
        F.col("rank").cast("int").alias("rank"),
        "ISIN",
        F.col("volume").alias("daily_traded_volume"),
        F.try_divide(F.col("volume").cast("double"), F.col("day_volume").cast("double")).alias("share"),
    )


def intraday_volume_profile(bars: DataFrame) -> DataFrame:
    """Volume and bars per security type and hour of day, with the hour's share of the type."""
    by_hour = (
        complete_bars(bars)
        .withColumn("hour", F.floor(F.col(MINUTE) / 60).cast("int"))
        .groupBy("SecurityType", "hour")
        .agg(F.sum("TradedVolume").alias("volume"), F.count(F.lit(1)).alias("bars"))
    )
    type_total = F.sum("volume").over(Window.partitionBy("SecurityType"))
    return by_hour.withColumn("share", F.try_divide(F.col("volume").cast("double"), type_total.cast("double")))


def type_currency_breakdown(bars: DataFrame) -> DataFrame:
    """Distinct securities, bars and volume per security type, currency and month."""
    per_security = (
        complete_bars(bars)
        .withColumn("month_start", F.trunc(DAY, "month"))
        .groupBy("SecurityType", "Currency", "month_start", "ISIN")
        .agg(F.count(F.lit(1)).alias("bars"), F.sum("TradedVolume").alias("volume"))
    )
    return per_security.groupBy("SecurityType", "Currency", "month_start").agg(
        F.count(F.lit(1)).alias("securities"), F.sum("bars").alias("bars"), F.sum("volume").alias("volume")
    )


def vwap_daily(bars: DataFrame) -> DataFrame:
    """Volume-weighted typical price ((high + low + end) / 3) per security and day."""
    typical = (F.col("MaxPrice") + F.col("MinPrice") + F.col("EndPrice")) / 3
    return (
        complete_bars(bars)
        .groupBy("ISIN", DAY)
        .agg(F.sum(typical * F.col("TradedVolume")).alias("pv"), F.sum("TradedVolume").alias("volume"))
        .select(
            "ISIN",
            F.col(DAY).alias("Date"),
            F.try_divide(F.col("pv"), F.col("volume").cast("double")).alias("vwap"),
            "volume",
        )
    )


def approx_distinct_securities_daily(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the securities traded each day (relative error ``rsd``)."""
    return (
        complete_bars(bars)
        .groupBy(DAY)
        .agg(F.approx_count_distinct("ISIN", rsd).cast("double").alias("approx_securities"))
        .withColumnRenamed(DAY, "Date")
    )


def latest_security_type(bars: DataFrame) -> DataFrame:
    """Each security's type on its latest complete bar (ties: greatest type)."""
    return _latest_type(_volume_and_last_type_per_day(bars))


def _volume_and_last_type_per_day(bars: DataFrame) -> DataFrame:
    last = F.struct(F.col(MINUTE).alias("minute"), F.col("SecurityType").alias("type"))
    return (
        complete_bars(bars)
        .groupBy("ISIN", DAY)
        .agg(F.sum("TradedVolume").alias("volume"), F.max(last).alias("last"))
    )


def _latest_type(per_day: DataFrame) -> DataFrame:
    key = F.struct(F.col(DAY), F.col("last.minute"), F.col("last.type").alias("type"))
    return per_day.groupBy("ISIN").agg(F.max(key).getField("type").alias("SecurityType"))


def approx_volume_quantiles(bars: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of daily volume per security type.

    Each security counts under the type of its latest complete bar.  Daily
    volumes and each day's last type come from one security-day aggregate;
    a window over each security's days (one row per day) picks its type,
    so the bars are scanned once.  The quantiles come from Spark's
    mergeable percentile sketch, so memory per group is bounded by
    ``accuracy`` whatever the group's size.
    """
    per_day = _volume_and_last_type_per_day(bars)
    key = F.struct(F.col(DAY), F.col("last.minute"), F.col("last.type").alias("type"))
    typed = per_day.select(
        "volume", F.max(key).over(Window.partitionBy("ISIN")).getField("type").alias("SecurityType")
    )
    q = F.percentile_approx(F.col("volume").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        typed.groupBy("SecurityType")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "SecurityType",
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def _largest_sums(counters: int):
    """Sums volumes per security in a table of at most ``counters`` rows.

    When it grows beyond that, all rows lose the largest volume that has no
    place in it.  Each unit lost by one row is lost by more than ``counters``
    rows, so no row loses more than the total divided by that number.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="float64")
        for batch in batches:
            kept = kept.add(batch.groupby("ISIN")["volume"].sum(), fill_value=0.0)
            if len(kept) > counters:
                ordered = kept.sort_values(ascending=False, kind="stable")
                kept = (ordered.iloc[:counters] - ordered.iloc[counters]).clip(lower=0.0).sort_index()
        yield pd.DataFrame({"ISIN": kept.index.astype(object), "volume": kept.to_numpy("float64")})

    return run


def heavy_hitters(bars: DataFrame, top: int = 20, counters: int = COUNTERS) -> DataFrame:
    """The ``top`` securities by total traded volume, found in one pass with bounded memory.

    Each task keeps ``counters`` sums, whatever the number of securities, and
    only those are merged.  A volume is never too high, and too low by at
    most the market's total divided by ``counters``; it is exact with no more
    securities than that.  Ties go to the smaller ISIN.
    """
    volumes = complete_bars(bars).select("ISIN", F.col("TradedVolume").alias("volume"))
    merged = volumes.mapInPandas(_largest_sums(counters), "ISIN string, volume double").groupBy("ISIN")
    return merged.agg(F.sum("volume").alias("approx_volume")).orderBy(F.desc("approx_volume"), "ISIN").limit(top)


def sample_bars(bars: DataFrame, fraction: float = 0.01, seed: int = 20240102) -> DataFrame:
    """A Bernoulli sample of bar lines: each line kept independently with ``fraction``.

    ``bars`` is a table read from Parquet files.  A line is kept by a hash of
    its file, its row in the file and the seed, so the same files and seed give
    the same sample however the read is split.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return bars.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))


def market_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Securities, bars, volume and trades per day over complete bars."""
    return market_daily_totals(read_bars(spark, root))


def most_traded_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most traded securities of each day and their share of its volume."""
    return most_traded_daily(daily_ohlcv(read_bars(spark, root)))


def intraday_volume_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Volume and bars per security type and hour of day, with each hour's share."""
    return intraday_volume_profile(read_bars(spark, root))


def type_currency_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Securities, bars and volume per security type, currency and month."""
    return type_currency_breakdown(read_bars(spark, root))


def vwap_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted typical price per security and day."""
    return vwap_daily(read_bars(spark, root))


def approx_distinct_securities_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of securities traded each day."""
    return approx_distinct_securities_daily(read_bars(spark, root))


def approx_volume_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of daily volume per security type."""
    return approx_volume_quantiles(read_bars(spark, root))


def heavy_hitter_securities_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty securities with the largest total traded volume."""
    return heavy_hitters(read_bars(spark, root), 20)


def sampled_bar_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of the bar lines."""
    return sample_bars(read_bars(spark, root))


# Reference queries (DuckDB) over the view ``bars``.
_COMPLETE = f"WITH cb AS ({COMPLETE_BARS_SQL})"

MARKET_DAILY_TOTALS_SQL = f"""{_COMPLETE}
SELECT _day AS Date, count(DISTINCT ISIN)::BIGINT AS securities, count(*)::BIGINT AS bars,
       sum(TradedVolume)::BIGINT AS volume, coalesce(sum(NumberOfTrades), 0)::BIGINT AS trades,
       count(*) FILTER (WHERE NumberOfTrades IS NULL)::BIGINT AS trades_missing
FROM cb GROUP BY _day
"""

MOST_TRADED_DAILY_SQL = f"""WITH daily AS (
  SELECT ISIN, _day AS Date, sum(TradedVolume)::BIGINT AS volume FROM ({COMPLETE_BARS_SQL}) GROUP BY ISIN, _day),
r AS (SELECT *, row_number() OVER (PARTITION BY Date ORDER BY volume DESC, ISIN ASC) AS rank,
             sum(volume) OVER (PARTITION BY Date) AS day_volume FROM daily)
SELECT Date, rank::INTEGER AS rank, ISIN, volume AS daily_traded_volume,
       volume::DOUBLE / nullif(day_volume::DOUBLE, 0) AS share
FROM r WHERE rank <= 10
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""{_COMPLETE},
h AS (SELECT SecurityType, (_minute // 60)::INTEGER AS hour, sum(TradedVolume)::BIGINT AS volume, count(*)::BIGINT AS bars
      FROM cb GROUP BY SecurityType, (_minute // 60)::INTEGER)
SELECT *, volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY SecurityType), 0)::DOUBLE AS share FROM h
"""

TYPE_CURRENCY_BREAKDOWN_SQL = f"""{_COMPLETE}
SELECT SecurityType, Currency, date_trunc('month', _day)::DATE AS month_start,
       count(DISTINCT ISIN)::BIGINT AS securities, count(*)::BIGINT AS bars, sum(TradedVolume)::BIGINT AS volume
FROM cb GROUP BY SecurityType, Currency, date_trunc('month', _day)::DATE
"""

VWAP_DAILY_SQL = f"""{_COMPLETE}
SELECT ISIN, _day AS Date,
       sum((MaxPrice + MinPrice + EndPrice) / 3 * TradedVolume) / nullif(sum(TradedVolume), 0)::DOUBLE AS vwap,
       sum(TradedVolume)::BIGINT AS volume
FROM cb GROUP BY ISIN, _day
"""

HEAVY_HITTER_SECURITIES_SQL = f"""{_COMPLETE}
SELECT ISIN, sum(TradedVolume)::DOUBLE AS approx_volume FROM cb GROUP BY ISIN
ORDER BY sum(TradedVolume) DESC, ISIN ASC LIMIT 20
"""

