"""The landing area of delivered bar files: listing and date-pruned extraction.

Delivered files sit under keys that start with their date
(``YYYY-MM-DD/YYYY-MM-DD_BINS_XMKTnn_sss.csv``).  The folders are not
Hive-style partitions, so Catalyst cannot prune them by ``Date``; pruning is
done by building one brace glob over the wanted date prefixes, so that only
those files are ever listed and read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.schema import BAR_FILE_SCHEMA
from tickfold.sources.csv_files import empty_bar_lines, qualified_root, read_bar_files, relative_key

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def _missing_path(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Keys (paths relative to ``root``), sizes and times of the files whose key starts with ``prefix``.

    Files at any depth count; the prefix is plain text, not a pattern.  A
    prefix that matches nothing, or a missing root, gives an empty table.
    File contents are never read.
    """
    base = qualified_root(spark, root)
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    except AnalysisException as e:
        if _missing_path(e):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    return (
        listing.select(
            relative_key(F.col("path"), base).alias("file_key"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
        .where(F.col("file_key").startswith(prefix))
    )


def extract_dates(
    spark: SparkSession,
    root: str,
    dates: list[str],
    schema: T.StructType = BAR_FILE_SCHEMA,
    sep: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Bar lines of the files whose key starts with one of ``dates``.

    Dates without files are skipped; no date or no file gives an empty
    table with the bar columns.  A line's own date plays no part: a late
    line sits under the date of the file that delivered it.
    """
    if not dates:
        return empty_bar_lines(spark, schema)
    glob = f"{root.rstrip('/')}/{{{','.join(dates)}}}*"
    return read_bar_files(spark, root, paths=[glob], schema=schema, sep=sep, encoding=encoding)
