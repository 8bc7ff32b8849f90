"""Named Parquet tables under a root folder.

A data set is a folder holding one ``<name>.parquet`` per table.  Reads are
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data set at ``root``."""
    return spark.read.parquet(table_path(root, name))


def landing_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_rows")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")
