"""Data quality of delivered bar lines: typing, exact duplicates and quarantine.

Exact duplicates are found by grouping on every column.  The grouping has a
map-side partial step, so a line delivered many times collapses before the
shuffle; what crosses the network is one row per distinct line per task.
Spark's grouping treats nulls as equal and NaN as equal to NaN, which is
the duplicate rule of the delivery checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.cleaning import COMPLETE_BAR_SQL, TEXT_PRESENT_SQL, is_complete, nan_to_null, null_if_missing
from tickfold.functions.timecols import DATE_SQL, MINUTE_SQL, key_date, minute_of_day, parse_date
from tickfold.operators.replicate import replicate_rows
from tickfold.schema import BARS_COLUMNS
from tickfold.session import work_dir
from tickfold.sources.tables import read_bars

REASONS = ("incomplete", "repeat", "bad_price", "weekend", "late_file")

TEXT_COLUMNS = ("ISIN", "Mnemonic", "SecurityDesc", "SecurityType", "Currency")
PRICE_COLUMNS = ("StartPrice", "MaxPrice", "MinPrice", "EndPrice")


def typed_bars(bars: DataFrame) -> DataFrame:
    """Bar lines with missing-value tokens and NaN as null and dates and minutes parsed.

    One row per line; nothing is dropped or trimmed.
    """
    return bars.select(
        "source_key",
        key_date("source_key").alias("file_date"),
        *[null_if_missing(c).alias(c) for c in TEXT_COLUMNS],
        "SecurityID",
        parse_date("Date").alias("Date"),
        minute_of_day("Time").alias("bar_minute"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "TradedVolume",
        "NumberOfTrades",
    )


def distinct_lines(bars: DataFrame) -> DataFrame:
    """Each distinct line once with ``copies``, its number of occurrences."""
    return bars.groupBy(*BARS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_lines(bars: DataFrame) -> DataFrame:
    """Lines delivered at least twice, where they sit and how many copies exist."""
    return (
        distinct_lines(bars)
        .where(F.col("copies") >= 2)
        .select("source_key", "ISIN", "Date", "Time", "StartPrice", "EndPrice", "TradedVolume", "copies")
    )


def bad_price() -> Column:
    s, e, lo, hi = (F.col(c) for c in ("StartPrice", "EndPrice", "MinPrice", "MaxPrice"))
    return (s <= 0) | (e <= 0) | (lo <= 0) | (hi <= 0) | (lo > hi) | (s < lo) | (s > hi) | (e < lo) | (e > hi)


def first_rule_of_complete_line() -> Column:
    """The first rule after completeness and repetition that a line breaks, or null."""
    return (
        F.when(bad_price(), F.lit("bad_price"))
        .when(F.dayofweek(parse_date("Date")).isin(1, 7), F.lit("weekend"))
        .when(F.substring("source_key", 1, 10) != F.col("Date"), F.lit("late_file"))
    )


def _classified(bars: DataFrame) -> DataFrame:
    return (
        distinct_lines(bars)
        .withColumn("_complete", is_complete())
        .withColumn("_rule", F.when(F.col("_complete"), first_rule_of_complete_line()))
    )


def _outcomes_per_line(bars: DataFrame) -> DataFrame:
    """Each distinct line with its outcomes: (reason, number of copies) pairs, exploded.

    A null reason means clean.  All outcomes of a line come out of one
    generator, so the bars are read and counted once for every outcome.
    """
    c = _classified(bars)

    def entry(reason: Column, n: Column) -> Column:
        return F.struct(reason.cast("string").alias("reason"), n.cast("long").alias("_n"))

    complete, rule, copies = F.col("_complete"), F.col("_rule"), F.col("copies")
    entries = F.when(~complete, F.array(entry(F.lit("incomplete"), copies))).otherwise(
        F.array(entry(F.lit("repeat"), copies - 1), entry(rule, F.lit(1)))
    )
    return c.select(*BARS_COLUMNS, F.inline(entries)).where(F.col("_n") > 0)


def quarantine_outcomes(bars: DataFrame) -> DataFrame:
    """Every line with ``outcome`` (clean or quarantined) and ``reason``, copies expanded.

    A quarantined line carries ``reason``, the first rule it breaks:
    incomplete, repeat (all but one of k identical lines), bad_price,
    weekend, late_file.  Clean lines plus quarantined lines are the input
    multiset, and both come out of one pass, so one job can write them as
    two folders of one partitioned output.
    """
    rows = replicate_rows(_outcomes_per_line(bars), "_n")
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    return rows.withColumn("outcome", outcome)


def quarantine(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bar lines into (clean, quarantined-with-reason)."""
    rows = quarantine_outcomes(bars)
    clean = rows.where(F.col("outcome") == "clean").select(*BARS_COLUMNS)
    quarantined = rows.where(F.col("outcome") == "quarantined").select(*BARS_COLUMNS, "reason")
    return clean, quarantined


def write_quarantine(bars: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined lines under ``target``; returns both tables.

    Either may be empty: the folder of an outcome that no line has is missing.
    """
    outcomes = quarantine_outcomes(bars)
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(target)
    written = bars.sparkSession.read.schema(outcomes.schema).parquet(target)
    clean = written.where("outcome = 'clean'").select(*BARS_COLUMNS)
    return clean, written.where("outcome = 'quarantined'").select(*BARS_COLUMNS, "reason")


def quality_summary(bars: DataFrame) -> DataFrame:
    """Per day: all lines, clean lines and lines per first broken rule."""
    c = _classified(bars).withColumn("_day", parse_date("Date")).where(F.col("_day").isNotNull())
    n = F.col("copies")
    complete = F.col("_complete")
    rule = F.col("_rule")

    def count_rule(name: str) -> Column:
        return F.sum(F.when(complete & (rule == name), 1).otherwise(0)).cast("bigint").alias(name)

    return c.groupBy(F.col("_day").alias("Date")).agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(complete & rule.isNull(), 1).otherwise(0)).cast("bigint").alias("clean"),
        F.sum(F.when(~complete, n).otherwise(0)).cast("bigint").alias("incomplete"),
        F.sum(F.when(complete, n - 1).otherwise(0)).cast("bigint").alias("repeat"),
        count_rule("bad_price"),
        count_rule("weekend"),
        count_rule("late_file"),
    )


def typed_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Every bar line typed: missing tokens and NaN as null, dates and minutes parsed."""
    return typed_bars(read_bars(spark, root))


def duplicate_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return duplicate_lines(read_bars(spark, root))


def quarantine_bad_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the clean and quarantined tables to a new work folder; returns the quarantined one."""
    target = work_dir(spark, "quarantine") + "/tables"
    return write_quarantine(read_bars(spark, root), target)[1]


def bar_quality_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day: all lines, clean lines and lines per first broken rule."""
    return quality_summary(read_bars(spark, root))


# Reference queries (DuckDB) over the view ``bars``.
_ALL = ", ".join(BARS_COLUMNS)
_BAD_PRICE_SQL = (
    "(StartPrice <= 0 OR EndPrice <= 0 OR MinPrice <= 0 OR MaxPrice <= 0 OR MinPrice > MaxPrice "
    "OR StartPrice < MinPrice OR StartPrice > MaxPrice OR EndPrice < MinPrice OR EndPrice > MaxPrice)"
)
_CLASSIFIED_SQL = f"""l AS (SELECT {_ALL}, count(*) AS copies FROM bars GROUP BY ALL),
c AS (SELECT *, ({COMPLETE_BAR_SQL}) AS _complete,
             CASE WHEN NOT ({COMPLETE_BAR_SQL}) THEN NULL
                  WHEN {_BAD_PRICE_SQL} THEN 'bad_price'
                  WHEN dayofweek({DATE_SQL.format(d='Date')}) IN (0, 6) THEN 'weekend'
                  WHEN substr(source_key, 1, 10) <> Date THEN 'late_file' END AS _rule
      FROM l)"""

_TEXT_AS_NULL_SQL = ", ".join(f"CASE WHEN {TEXT_PRESENT_SQL(c)} THEN {c} END AS {c}" for c in TEXT_COLUMNS)
_NAN_AS_NULL_SQL = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in PRICE_COLUMNS)
TYPED_BARS_SQL = f"""
SELECT source_key, {DATE_SQL.format(d="substr(source_key, 1, 10)")} AS file_date, {_TEXT_AS_NULL_SQL},
       SecurityID, {DATE_SQL.format(d="Date")} AS Date, {MINUTE_SQL.format(t="Time")} AS bar_minute,
       {_NAN_AS_NULL_SQL}, TradedVolume, NumberOfTrades
FROM bars
"""

DUPLICATE_BARS_SQL = f"""WITH l AS (SELECT {_ALL}, count(*) AS copies FROM bars GROUP BY ALL)
SELECT source_key, ISIN, Date, Time, StartPrice, EndPrice, TradedVolume, copies::BIGINT AS copies FROM l WHERE copies >= 2
"""

QUARANTINE_BAD_BARS_SQL = f"""WITH {_CLASSIFIED_SQL},
q AS (SELECT {_ALL}, 'incomplete' AS reason, copies AS n FROM c WHERE NOT _complete
      UNION ALL SELECT {_ALL}, 'repeat', copies - 1 FROM c WHERE _complete AND copies > 1
      UNION ALL SELECT {_ALL}, _rule, 1 FROM c WHERE _rule IS NOT NULL)
SELECT {_ALL}, reason FROM q, range(n)
"""

BAR_QUALITY_SUMMARY_SQL = f"""WITH {_CLASSIFIED_SQL}
SELECT {DATE_SQL.format(d='Date')} AS Date, sum(copies)::BIGINT AS lines,
       count(*) FILTER (WHERE _complete AND _rule IS NULL)::BIGINT AS clean,
       coalesce(sum(copies) FILTER (WHERE NOT _complete), 0)::BIGINT AS incomplete,
       coalesce(sum(copies - 1) FILTER (WHERE _complete), 0)::BIGINT AS repeat,
       count(*) FILTER (WHERE _rule = 'bad_price')::BIGINT AS bad_price,
       count(*) FILTER (WHERE _rule = 'weekend')::BIGINT AS weekend,
       count(*) FILTER (WHERE _rule = 'late_file')::BIGINT AS late_file
FROM c WHERE {DATE_SQL.format(d='Date')} IS NOT NULL GROUP BY 1
"""
