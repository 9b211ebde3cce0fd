"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder
(a local path or any Hadoop-compatible URI). Reads are lazy, so filters and
column selections made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
