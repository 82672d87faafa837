"""Publishing the daily report: CSV and Parquet outputs, guarded writes and snapshots.

Each job computes the daily report over all bars of a data folder, writes
it to a new folder under the session's checkpoint folder, and returns the
written table as read back, so the output format's round trip is part of
what it returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.daily import daily_report
from tickfold.session import work_dir
from tickfold.sinks.writers import CSV_OPTIONS, publish_snapshot, write_table
from tickfold.sources.tables import read_bars

SNAPSHOT_RUN_TIME = dt.datetime(2026, 1, 1, 6, 0, 0)


def _report(spark: SparkSession, root: str) -> DataFrame:
    return daily_report(read_bars(spark, root))


def csv_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily report written as CSV and read back."""
    report = _report(spark, root)
    path = work_dir(spark, "report-csv") + "/report"
    if not write_table(report, path, "csv"):
        return report
    return spark.read.options(**CSV_OPTIONS).schema(report.schema).csv(path)


def parquet_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily report written as Parquet and read back."""
    report = _report(spark, root)
    path = work_dir(spark, "report-parquet") + "/report"
    return spark.read.parquet(path) if write_table(report, path, "parquet") else report


def guarded_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the report and, through the same guard, an empty selection of it (which leaves nothing)."""
    report = _report(spark, root)
    base = work_dir(spark, "report-guarded")
    write_table(report.where("Date < DATE '1900-01-01'"), f"{base}/empty", "parquet")
    return spark.read.parquet(f"{base}/report") if write_table(report, f"{base}/report", "parquet") else report


def snapshot_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily report published as a sorted, time-stamped snapshot and read back."""
    report = _report(spark, root)
    path = publish_snapshot(report, work_dir(spark, "report-snapshots"), SNAPSHOT_RUN_TIME, sort_by=["ISIN", "Date"])
    return spark.read.parquet(path) if path else report
