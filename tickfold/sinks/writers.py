"""Writing reports: guarded CSV or Parquet output and time-stamped snapshots.

An empty table writes nothing and leaves an earlier output alone.  The rows
are counted while they are written, so the report is computed once; a new
folder that turns out to hold no row is removed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickfold.session import checkpointed
from tickfold.sources.csv_files import path_exists

SUPPORTED_FORMATS = ("csv", "parquet")

# CSV options that keep text exactly as computed (padding included); quotes
# inside quoted text are doubled, as in RFC 4180.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


class UnsupportedFormatError(ValueError):
    """The requested output format is neither csv nor parquet."""


def _delete_own_output(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def write_table(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> bool:
    """Write ``df`` to ``path`` as csv or parquet; returns False when it had no row.

    The format is checked before anything is written.  A table without rows
    leaves no new folder behind and, with ``mode="overwrite"``, keeps what
    was there.
    """
    if fmt not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(f"unsupported output format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    replaces = path_exists(df.sparkSession, path)
    if replaces and mode != "errorifexists":
        df = checkpointed(df)
        if df.isEmpty():
            return False
    rows = Observation()
    writer = df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    writer.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else writer.parquet(path)
    if not rows.get["rows"] and not replaces:
        _delete_own_output(df, path)
        return False
    return True


def snapshot_path(target_root: str, run_time: dt.datetime, stamp_format: str = "%Y%m%d_%H%M%S") -> str:
    """Folder of one run's snapshot: ``<target_root>/run=<stamp>``."""
    return f"{target_root.rstrip('/')}/run={run_time.strftime(stamp_format)}"


def publish_snapshot(
    df: DataFrame,
    target_root: str,
    run_time: dt.datetime,
    fmt: str = "parquet",
    stamp_format: str = "%Y%m%d_%H%M%S",
    sort_by: list[str] | None = None,
) -> str | None:
    """Write one run's report under its own time-stamped folder; earlier runs are kept.

    ``sort_by`` orders the snapshot globally (a range-partitioned sort of
    the report rows).  Returns the folder, or None when the report was
    empty and nothing was kept.  A snapshot is complete once Spark's
    ``_SUCCESS`` marker is in it.
    """
    path = snapshot_path(target_root, run_time, stamp_format)
    if sort_by:
        df = df.orderBy(*sort_by)
    return path if write_table(df, path, fmt) else None
