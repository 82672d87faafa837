"""Reading the Parquet tables of a data folder.

A data folder holds one Parquet table per name (``bars``, ``bar_files``,
``ledger``, ``published_reports``).  Scans are lazy; Catalyst prunes the
columns and pushes the filters of whatever query reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bars")


def read_bar_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_files")


def read_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger")


def read_published_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_reports")
