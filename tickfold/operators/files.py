"""Delivery audits of the source files: manifest, header variants, empty and late files.

The file listing (``bar_files``) has one row per delivered object; bars are
reduced to one row per file (or per file and security) with a map-side
partial aggregate before they meet the listing, so the joins here move
file-sized, not bar-sized, data.  The ledger side is one row per recorded
calendar date, a size bounded by the calendar, and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.timecols import DATE_SQL, RUN_TIMESTAMP_SQL, key_date, run_timestamp, trimmed_date
from tickfold.schema import BARS_COLUMNS, STANDARD_BAR_COLUMNS
from tickfold.sources.tables import read_bar_files, read_bars, read_ledger_table


def manifest(bar_files: DataFrame, prefix: str) -> DataFrame:
    """Files whose key starts with ``prefix`` (plain text), with size, date prefix and hour bin."""
    return bar_files.where(F.col("file_key").startswith(prefix)).select(
        "file_key",
        "size_bytes",
        key_date("file_key").alias("file_date"),
        F.regexp_extract("file_key", r"XMKT([0-9]{2})", 1).try_cast("int").alias("bin"),
    )


def lines_per_file(bars: DataFrame) -> DataFrame:
    return bars.groupBy("source_key").agg(F.count(F.lit(1)).alias("lines"))


def header_drift(bar_files: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per distinct header text: files, lines, date range and column differences."""
    per_file = bar_files.join(lines_per_file(bars), bar_files["file_key"] == F.col("source_key"), "left")
    grouped = per_file.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.min(key_date("file_key")).alias("first_file_date"),
        F.max(key_date("file_key")).alias("last_file_date"),
    )
    names = F.split(F.col("header"), ",")
    standard = F.array(*[F.lit(c) for c in STANDARD_BAR_COLUMNS])
    in_header = F.filter(names, lambda x: F.array_contains(standard, x))
    in_standard = F.filter(standard, lambda x: F.array_contains(names, x))
    return grouped.select(
        "header",
        "files",
        "lines",
        "first_file_date",
        "last_file_date",
        F.filter(standard, lambda x: ~F.array_contains(names, x)).alias("missing_columns"),
        F.filter(names, lambda x: ~F.array_contains(standard, x)).alias("extra_columns"),
        (in_header == in_standard).alias("same_order"),
    )


def empty_files(bar_files: DataFrame, bars: DataFrame) -> DataFrame:
    """Delivered files holding a header but no bar line."""
    keys = bars.select(F.col("source_key").alias("file_key")).distinct()
    return bar_files.join(keys, "file_key", "left_anti").select(
        "file_key", key_date("file_key").alias("file_date"), "size_bytes", "landed_at"
    )


def first_recorded(ledger: DataFrame) -> DataFrame:
    """Per recorded date, the earliest run time that recorded it."""
    return (
        ledger.select(trimmed_date("source_date").alias("file_date"), run_timestamp("datetime_of_processing").alias("t"))
        .groupBy("file_date")
        .agg(F.min("t").alias("first_recorded_at"))
        .where(F.col("file_date").isNotNull() & F.col("first_recorded_at").isNotNull())
    )


def late_files(bar_files: DataFrame, bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files that landed after the ledger had recorded their date, with their line counts."""
    files = bar_files.withColumn("file_date", key_date("file_key"))
    late = files.join(F.broadcast(first_recorded(ledger)), "file_date").where(
        F.col("landed_at") > F.col("first_recorded_at")
    )
    return late.join(lines_per_file(bars), late["file_key"] == F.col("source_key"), "left").select(
        "file_key", "file_date", "landed_at", "first_recorded_at", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def late_dates(bar_files: DataFrame, bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Dates to report again because late files with lines arrived for them.

    The late files are found first, so one scan of the bars keeps only their
    lines and reduces them to one row per file and security before counting.
    """
    files = bar_files.withColumn("file_date", key_date("file_key"))
    late = (
        files.join(F.broadcast(first_recorded(ledger)), "file_date")
        .where(F.col("landed_at") > F.col("first_recorded_at"))
        .select(F.col("file_key").alias("source_key"), "file_date", "landed_at")
    )
    lines = bars.select("source_key", "ISIN").join(late, "source_key")
    lines = lines.groupBy("file_date", "source_key", "landed_at", "ISIN").agg(F.count(F.lit(1)).alias("lines"))
    return lines.groupBy("file_date").agg(
        F.count_distinct("source_key").alias("late_files"),
        F.sum("lines").alias("late_lines"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("ISIN").alias("affected_securities"),
    )


def calendar_dates(first: str, last: str) -> list[str]:
    """Every calendar date from ``first`` to ``last`` as ``YYYY-MM-DD`` text."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def lines_under_dates(bars: DataFrame, dates: list[str]) -> DataFrame:
    """Bar lines of files whose key starts with one of ``dates``.

    Each date becomes a prefix filter on ``source_key``, which the Parquet
    scan receives as pushed ``StringStartsWith`` filters; an empty list
    gives an empty table with the bars schema.
    """
    cond = F.lit(False)
    for d in dates:
        cond = cond | F.col("source_key").startswith(d)
    return bars.where(cond).select(*BARS_COLUMNS)


MANIFEST_PREFIX = "2025-03"
EXTRACT_DATES = ("2025-03-01", "2025-03-09")


def file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Files listed under the key prefix 2025-03, with size, date prefix and hour bin."""
    return manifest(read_bar_files(spark, root), MANIFEST_PREFIX)


def header_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Header variants of the delivered files with their files, lines and column differences."""
    return header_drift(read_bar_files(spark, root), read_bars(spark, root))


def empty_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files that hold no bar line."""
    return empty_files(read_bar_files(spark, root), read_bars(spark, root))


def late_file_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after the ledger recorded their date."""
    return late_files(read_bar_files(spark, root), read_bars(spark, root), read_ledger_table(spark, root))


def late_dates_to_reprocess_job(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose reports must be redone because late files with lines arrived."""
    return late_dates(read_bar_files(spark, root), read_bars(spark, root), read_ledger_table(spark, root))


def date_pruned_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Bar lines of the files under the dates 2025-03-01 to 2025-03-09."""
    return lines_under_dates(read_bars(spark, root), calendar_dates(*EXTRACT_DATES))


# Reference queries (DuckDB) over the views ``bars``, ``bar_files`` and ``ledger``.
FILE_MANIFEST_SQL = f"""
SELECT file_key, size_bytes, {DATE_SQL.format(d="substr(file_key, 1, 10)")} AS file_date,
       try_cast(nullif(regexp_extract(file_key, 'XMKT([0-9]{{2}})', 1), '') AS INTEGER) AS bin
FROM bar_files WHERE starts_with(file_key, '{MANIFEST_PREFIX}')
"""

_STANDARD_LIST_SQL = "[" + ", ".join(f"'{c}'" for c in STANDARD_BAR_COLUMNS) + "]"
HEADER_DRIFT_SQL = f"""WITH lp AS (SELECT source_key, count(*) AS lines FROM bars GROUP BY source_key),
g AS (SELECT header, count(*)::BIGINT AS files, coalesce(sum(lines), 0)::BIGINT AS lines,
             min({DATE_SQL.format(d="substr(file_key, 1, 10)")}) AS first_file_date,
             max({DATE_SQL.format(d="substr(file_key, 1, 10)")}) AS last_file_date
      FROM bar_files LEFT JOIN lp ON lp.source_key = bar_files.file_key GROUP BY header)
SELECT header, files, lines, first_file_date, last_file_date,
       list_filter({_STANDARD_LIST_SQL}, lambda x: NOT list_contains(string_split(header, ','), x)) AS missing_columns,
       list_filter(string_split(header, ','), lambda x: NOT list_contains({_STANDARD_LIST_SQL}, x)) AS extra_columns,
       list_filter(string_split(header, ','), lambda x: list_contains({_STANDARD_LIST_SQL}, x))
         = list_filter({_STANDARD_LIST_SQL}, lambda x: list_contains(string_split(header, ','), x)) AS same_order
FROM g
"""

EMPTY_FILES_SQL = f"""
SELECT file_key, {DATE_SQL.format(d="substr(file_key, 1, 10)")} AS file_date, size_bytes, landed_at
FROM bar_files WHERE file_key NOT IN (SELECT DISTINCT source_key FROM bars)
"""

_FIRST_RECORDED_SQL = f"""fr AS (
  SELECT {DATE_SQL.format(d="trim(source_date)")} AS file_date, min({RUN_TIMESTAMP_SQL.format(t="datetime_of_processing")}) AS first_recorded_at
  FROM ledger GROUP BY 1 HAVING file_date IS NOT NULL AND first_recorded_at IS NOT NULL)"""

LATE_FILE_AUDIT_SQL = f"""WITH {_FIRST_RECORDED_SQL},
lp AS (SELECT source_key, count(*) AS lines FROM bars GROUP BY source_key)
SELECT f.file_key, fr.file_date, f.landed_at, fr.first_recorded_at, coalesce(lp.lines, 0)::BIGINT AS lines
FROM bar_files f JOIN fr ON fr.file_date = {DATE_SQL.format(d="substr(f.file_key, 1, 10)")}
LEFT JOIN lp ON lp.source_key = f.file_key
WHERE f.landed_at > fr.first_recorded_at
"""

LATE_DATES_TO_REPROCESS_SQL = f"""WITH a AS ({LATE_FILE_AUDIT_SQL}), l AS (SELECT * FROM a WHERE lines > 0)
SELECT l.file_date, count(*)::BIGINT AS late_files, sum(lines)::BIGINT AS late_lines, max(landed_at) AS last_landed_at,
       (SELECT count(DISTINCT b.ISIN) FROM bars b JOIN l l2 ON b.source_key = l2.file_key
        WHERE l2.file_date = l.file_date)::BIGINT AS affected_securities
FROM l GROUP BY l.file_date
"""

DATE_PRUNED_EXTRACT_SQL = (
    "SELECT " + ", ".join(BARS_COLUMNS) + " FROM bars WHERE substr(source_key, 1, 10) IN ("
    + ", ".join(f"'{d}'" for d in calendar_dates(*EXTRACT_DATES))
    + ")"
)
