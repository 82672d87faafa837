"""Published report snapshots: consolidation, restatements and reconciliation.

Each run publishes a snapshot of the report; snapshots overlap in dates, so
one security-day can appear under several run stamps with different values
when data was restated.  A security-day appears in at most a handful of
snapshots, so grouping or windowing by (ISIN, Date) never builds a large
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions.numeric import ROUND_SQL, round_half_even
from tickfold.functions.timecols import DATE_SQL, parse_date, trimmed_date
from tickfold.operators.daily import COMPLETE_BARS_SQL, DAILY_REPORT_SQL, DAY, complete_bars, daily_report
from tickfold.schema import DEFAULT_REPORT, FIRST_REPORT_DATE
from tickfold.sources.tables import read_bars, read_ledger_table, read_published_reports

VALUE_COLUMNS = (
    "opening_price_eur",
    "closing_price_eur",
    "minimum_price_eur",
    "maximum_price_eur",
    "daily_traded_volume",
    "change_prev_closing_pct",
)


def consolidated_snapshots(published: DataFrame) -> DataFrame:
    """The latest published values of each security-day: the row of the greatest run stamp."""
    w = Window.partitionBy("ISIN", "Date").orderBy(F.col("run_stamp").desc())
    return (
        published.withColumn("Date", parse_date("Date"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("ISIN", "Date", "run_stamp", *VALUE_COLUMNS)
    )


def restatements(published: DataFrame) -> DataFrame:
    """Security-days published with at least two different value tuples."""
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (
        published.groupBy("ISIN", parse_date("Date").alias("Date"))
        .agg(
            F.count_distinct(values).alias("versions"),
            F.count_distinct("run_stamp").alias("runs"),
            F.min("run_stamp").alias("first_run"),
            F.max("run_stamp").alias("last_run"),
            F.min("opening_price_eur").alias("open_min"),
            F.max("opening_price_eur").alias("open_max"),
            F.min("daily_traded_volume").alias("volume_min"),
            F.max("daily_traded_volume").alias("volume_max"),
        )
        .where(F.col("versions") >= 2)
    )


def reconcile(published: DataFrame, bars: DataFrame) -> DataFrame:
    """Security-days where the latest published values and a fresh report disagree.

    The fresh report covers all bars from the first report date up to the
    last published date.  Prices and changes are compared after rounding
    both sides to two decimals; nulls compare equal.
    """
    p = consolidated_snapshots(published)
    last_published = published.agg(F.max(parse_date("Date"))).scalar()
    r = daily_report(bars, FIRST_REPORT_DATE).where(F.col("Date") <= last_published)
    names = DEFAULT_REPORT
    pairs = [
        (names.open, True),
        (names.close, True),
        (names.low, True),
        (names.high, True),
        (names.volume, False),
        (names.change, True),
    ]
    pa = p.select("ISIN", "Date", F.lit(True).alias("_p"), *[
        (round_half_even(c) if rounded else F.col(c)).alias(f"p_{c}") for c, rounded in pairs
    ])
    ra = r.select("ISIN", "Date", F.lit(True).alias("_r"), *[F.col(c).alias(f"r_{c}") for c, _ in pairs])
    j = pa.join(ra, ["ISIN", "Date"], "full_outer")
    same = F.lit(True)
    for c, _ in pairs:
        same = same & F.col(f"p_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_published"))
        .when(F.col("_p").isNull(), F.lit("only_recomputed"))
        .when(~same, F.lit("differs"))
    )
    return (
        j.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "ISIN",
            "Date",
            "status",
            F.col(f"p_{names.open}").alias("published_open"),
            F.col(f"r_{names.open}").alias("recomputed_open"),
            F.col(f"p_{names.volume}").alias("published_volume"),
            F.col(f"r_{names.volume}").alias("recomputed_volume"),
        )
    )


def recorded_without_report(ledger: DataFrame, published: DataFrame, bars: DataFrame) -> DataFrame:
    """Trading days the ledger records as processed but no published snapshot covers.

    Such a date will never be planned again, yet its report is missing (a
    run that failed after recording, or whose snapshot was lost).  Every
    input is reduced to one row per date before the joins.
    """
    recorded = (
        ledger.select(trimmed_date("source_date").alias("Date"))
        .where(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("times_recorded"))
    )
    traded = complete_bars(bars).groupBy(F.col(DAY).alias("Date")).agg(F.count(F.lit(1)).alias("complete_bars"))
    reported = published.select(parse_date("Date").alias("Date")).distinct()
    return (
        recorded.join(traded, "Date")
        .join(reported, "Date", "left_anti")
        .select(F.col("Date").alias("source_date"), "times_recorded", "complete_bars")
    )


def recorded_dates_without_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Recorded trading days without any published report row."""
    return recorded_without_report(
        read_ledger_table(spark, root), read_published_reports(spark, root), read_bars(spark, root)
    )


def snapshot_consolidation_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest published values of each security-day."""
    return consolidated_snapshots(read_published_reports(spark, root))


def snapshot_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """Security-days published with different values in different snapshots."""
    return restatements(read_published_reports(spark, root))


def report_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Security-days where published values and a fresh report disagree or exist on one side only."""
    return reconcile(read_published_reports(spark, root), read_bars(spark, root))


# Reference queries (DuckDB) over the views ``published_reports`` and ``bars``.
_VALUES = ", ".join(VALUE_COLUMNS)

SNAPSHOT_CONSOLIDATION_SQL = f"""
SELECT ISIN, {DATE_SQL.format(d="Date")} AS Date, run_stamp, {_VALUES} FROM published_reports
QUALIFY row_number() OVER (PARTITION BY ISIN, Date ORDER BY run_stamp DESC) = 1
"""

SNAPSHOT_RESTATEMENTS_SQL = f"""
SELECT ISIN, {DATE_SQL.format(d="Date")} AS Date, count(DISTINCT ({_VALUES}))::BIGINT AS versions,
       count(DISTINCT run_stamp)::BIGINT AS runs, min(run_stamp) AS first_run, max(run_stamp) AS last_run,
       min(opening_price_eur) AS open_min, max(opening_price_eur) AS open_max,
       min(daily_traded_volume) AS volume_min, max(daily_traded_volume) AS volume_max
FROM published_reports GROUP BY ISIN, Date HAVING count(DISTINCT ({_VALUES})) >= 2
"""

_R = ROUND_SQL
REPORT_RECONCILE_SQL = f"""WITH p AS ({SNAPSHOT_CONSOLIDATION_SQL}),
r AS (SELECT * FROM ({DAILY_REPORT_SQL}) WHERE Date <= (SELECT max(Date) FROM p)),
j AS (SELECT coalesce(p.ISIN, r.ISIN) AS ISIN, coalesce(p.Date, r.Date) AS Date,
             p.ISIN IS NOT NULL AS in_p, r.ISIN IS NOT NULL AS in_r,
             {_R.format(x="p.opening_price_eur")} AS p_open, r.opening_price_eur AS r_open,
             p.daily_traded_volume AS p_vol, r.daily_traded_volume AS r_vol,
             {_R.format(x="p.closing_price_eur")} IS NOT DISTINCT FROM r.closing_price_eur
             AND {_R.format(x="p.minimum_price_eur")} IS NOT DISTINCT FROM r.minimum_price_eur
             AND {_R.format(x="p.maximum_price_eur")} IS NOT DISTINCT FROM r.maximum_price_eur
             AND {_R.format(x="p.change_prev_closing_pct")} IS NOT DISTINCT FROM r.change_prev_closing_pct
             AND {_R.format(x="p.opening_price_eur")} IS NOT DISTINCT FROM r.opening_price_eur
             AND p.daily_traded_volume IS NOT DISTINCT FROM r.daily_traded_volume AS same
      FROM p FULL OUTER JOIN r ON p.ISIN = r.ISIN AND p.Date = r.Date)
SELECT ISIN, Date,
       CASE WHEN NOT in_r THEN 'only_published' WHEN NOT in_p THEN 'only_recomputed' ELSE 'differs' END AS status,
       p_open AS published_open, r_open AS recomputed_open, p_vol AS published_volume, r_vol AS recomputed_volume
FROM j WHERE NOT in_r OR NOT in_p OR NOT same
"""

RECORDED_DATES_WITHOUT_REPORT_SQL = f"""WITH rec AS (
  SELECT {DATE_SQL.format(d="trim(source_date)")} AS Date, count(*)::BIGINT AS times_recorded FROM ledger GROUP BY 1),
tr AS (SELECT _day AS Date, count(*)::BIGINT AS complete_bars FROM ({COMPLETE_BARS_SQL}) GROUP BY 1),
pub AS (SELECT DISTINCT {DATE_SQL.format(d="Date")} AS Date FROM published_reports)
SELECT rec.Date AS source_date, times_recorded, complete_bars
FROM rec JOIN tr ON rec.Date = tr.Date
WHERE rec.Date IS NOT NULL AND rec.Date NOT IN (SELECT Date FROM pub WHERE Date IS NOT NULL)
"""
