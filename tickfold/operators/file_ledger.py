"""The ledger of processed files: which version of which file a report has used.

A ledger of dates alone loses files that arrive after their date was
recorded.  With one row for each file and version, such a file is found by an
anti join of the store's listing with the ledger.  Its date then counts as
missing, so the next run resumes there, and as the run records the file, the
date comes back exactly once.  A file delivered again with other contents has
a new version and brings its date back too.

Listing and ledger have one row per file.  They are joined by Spark and only
dates reach the driver, so any number of files is fine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.timecols import key_date, trimmed_date
from tickfold.operators.ledger import (
    INCREMENTAL_PLAN_SQL,
    PLAN_AS_OF,
    PLAN_FIRST_DATE,
    PROCESSED_DATES_SQL,
    incremental_plan,
    processed_dates,
)
from tickfold.schema import LEDGER_DATE
from tickfold.sources.csv_files import path_exists
from tickfold.sources.landing import list_files
from tickfold.sources.tables import read_bar_files, read_ledger_table

FILE_LEDGER_SCHEMA = "file_key string, version string, recorded_at string"


def listed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Key and version of every file in the landing area; size and time tell versions apart."""
    version = F.concat_ws("-", "size_bytes", F.unix_micros("modified_at"))
    return list_files(spark, root).select("file_key", version.alias("version"))


def read_file_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored file ledger, empty if there is none yet."""
    return spark.read.schema(FILE_LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], FILE_LEDGER_SCHEMA)


def unprocessed_files(listing: DataFrame, recorded: DataFrame, first_date: str, as_of: str) -> DataFrame:
    """Listed files of the given dates whose version no run has recorded, with their date.

    Both tables have ``file_key`` and ``version``; repeated rows count once.
    """
    files = listing.select("file_key", "version", key_date("file_key").alias("file_date")).distinct()
    due = files.where(F.col("file_date").between(F.lit(first_date).cast("date"), F.lit(as_of).cast("date")))
    return due.join(recorded.select("file_key", "version"), ["file_key", "version"], "left_anti")


def without_due_dates(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """The ledger of dates without those that unprocessed files bring back."""
    due = files.select(F.col("file_date").alias("_due")).distinct()
    return ledger.join(due, trimmed_date(LEDGER_DATE) == F.col("_due"), "left_anti")


def record_files(files: DataFrame, path: str, run_time: dt.datetime) -> None:
    """Add files to the stored file ledger."""
    stamp = F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S"))
    files.select("file_key", "version", stamp.alias("recorded_at")).write.mode("append").parquet(path)


def files_seen_by(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """The files that were there when the ledger of dates last recorded their date.

    This starts a file ledger for a job that has kept only dates so far.
    ``files`` has file_key, version and landed_at.
    """
    runs = processed_dates(ledger).select(F.col(LEDGER_DATE).alias("file_date"), "last_processed_at")
    dated = files.withColumn("file_date", key_date("file_key"))
    seen = dated.join(F.broadcast(runs), "file_date").where("landed_at <= last_processed_at")  # one row for each date
    return seen.select("file_key", "version")


def file_level_plan(spark: SparkSession, ledger: DataFrame, files: DataFrame, first_date: str, as_of: str) -> DataFrame:
    """The next run's plan when late files count: its dates, with the number of new files of each."""
    due = unprocessed_files(files, files_seen_by(ledger, files), first_date, as_of)
    plan = incremental_plan(spark, without_due_dates(ledger, due), first_date, as_of)
    new = due.groupBy(F.col("file_date").alias(LEDGER_DATE)).agg(F.count("*").alias("new_files"))
    return plan.join(new, LEDGER_DATE, "left").withColumn("new_files", F.coalesce("new_files", F.lit(0)).cast("long"))


def file_level_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """What the next run has to scan so that no late file is lost."""
    files = read_bar_files(spark, root).select("file_key", F.col("etag").alias("version"), "landed_at")
    return file_level_plan(spark, read_ledger_table(spark, root), files, PLAN_FIRST_DATE, PLAN_AS_OF)


# Reference query (DuckDB): the plan of a ledger without the dates of new files.
_FILE_DATE = "try_cast(substr(file_key, 1, 10) AS DATE)"
FILE_LEVEL_PLAN_SQL = f"""WITH runs AS ({PROCESSED_DATES_SQL}),
due AS (SELECT file_key, {_FILE_DATE} AS file_date FROM bar_files LEFT JOIN runs ON source_date = {_FILE_DATE}
        WHERE {_FILE_DATE} BETWEEN DATE '{PLAN_FIRST_DATE}' AND DATE '{PLAN_AS_OF}'
          AND (last_processed_at IS NULL OR landed_at > last_processed_at)),
kept AS (SELECT * FROM ledger WHERE try_cast(trim(source_date) AS DATE) NOT IN (SELECT file_date FROM due)),
p AS ({INCREMENTAL_PLAN_SQL.replace("FROM ledger", "FROM kept")}),
n AS (SELECT file_date, count(*)::BIGINT AS new_files FROM due GROUP BY file_date)
SELECT p.*, coalesce(new_files, 0)::BIGINT AS new_files FROM p LEFT JOIN n ON n.file_date = p.source_date
"""
