"""Layer tables stored as Parquet folders.

Silver-style tables are partitioned on a column derived from their key, so
an upsert rewrites only the partitions its source touches: merged rows are
published with dynamic partition overwrite, which replaces exactly the
partitions present in them and leaves every other partition and its files alone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from stratus.session import new_workspace

PARTITION_COL = "_part"
# The one partition of a table that is always replaced as a whole.
WHOLE = "all"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table, restoring the column order (partition columns come last on read)."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    cols = list(columns) if columns else [c for c in df.columns if c != PARTITION_COL]
    return df.select(*cols)


def stored_partitions(spark: SparkSession, path: str) -> set[str]:
    """Partition values of the table at ``path``, of which there are few; an empty one for files outside any."""
    if not exists(spark, path):
        return set()
    inside = re.compile(f"/{PARTITION_COL}=([^/]*)/[^/]*$")
    return {found[1] if (found := inside.search(file)) else "" for file in spark.read.parquet(path).inputFiles()}


def _in_files(stored: DataFrame, files: int) -> DataFrame:
    """Stored rows in as many tasks as files are wanted; a shuffle is needed only to get more tasks than the scan has."""
    return stored.coalesce(files) if stored.rdd.getNumPartitions() >= files else stored.repartition(files)


def replace(df: DataFrame, path: str, files: int | None = None) -> int:
    """Replace a whole table's schema and contents; a rerun writes the same rows.  Returns their number.

    All rows form one partition.  Spark writes it to a staging folder and moves it into place when every
    task has succeeded, so rows are written once, a failed job leaves the old table, and ``df`` may
    read the table it replaces.  ``files`` sets the number of files.
    """
    spark, seen = df.sparkSession, Observation()
    other = stored_partitions(spark, path) - {WHOLE}
    df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if other:
        # Other partitions, or files right under the folder, would stay beside the new one, so all is rewritten by way of a copy.
        staged = new_workspace(spark, "replace")
        df.write.parquet(staged)
        rows = spark.read.schema(df.schema).parquet(staged)
        try:
            (_in_files(rows, files) if files else rows).write.mode("overwrite").parquet(path)
        except Exception as error:
            error.add_note(f"the complete new rows of {path} are in {staged}")
            raise
        return seen.get.get("rows", 0)
    whole = (df.repartition(files) if files else df).withColumn(PARTITION_COL, F.lit(WHOLE))
    whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COL).parquet(path)
    count = seen.get.get("rows", 0)
    if not count:
        clear_partitions(spark, path, df.schema, [WHOLE])
    return count


def create_if_missing(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty partitioned table when ``path`` holds none; returns True if created."""
    if exists(spark, path):
        return False
    # A partitioned write without rows leaves no file, hence no schema; one empty partition does.
    spark.createDataFrame([], schema).write.parquet(f"{path.rstrip('/')}/{PARTITION_COL}=none")
    return True


def publish_partitions(df: DataFrame, path: str, placed: bool = False) -> None:
    """Replace exactly the partitions present in ``df`` (which carries ``PARTITION_COL``).

    ``df`` may read the table it rewrites: dynamic partition overwrite writes all rows
    to a staging folder inside the table and moves whole partitions into place only
    when every task has succeeded, so rows are written once and a failed job changes nothing.
    With ``placed`` each task writes the rows that it holds.
    """
    # Rebalancing gives each partition few, well-sized files and still splits one that holds most rows.
    balanced = df if placed else df.hint("rebalance", PARTITION_COL)
    balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COL).parquet(path)


def clear_partitions(spark: SparkSession, path: str, schema: StructType, values: Sequence[str]) -> None:
    """Overwrite whole partitions with no rows, which publishing cannot do."""
    for value in values:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION_COL}={value}")


def month_partition(date_col: str = "date") -> Column:
    """Default silver partitioning: the calendar month of the key's date.

    Daily loads touch only the newest months, so an upsert rewrites a few
    partitions instead of the whole table, and the folder count grows with
    time, not with the number of entities.
    """
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none"))


def day_bucket_partition(buckets: int, date_col: str = "date", entity_col: str = "location") -> Column:
    """Finer partitioning for large tables: the key's day plus a hash bucket of the entity.

    A micro-batch or a daily load then rewrites only the (day, bucket)
    partitions it touches -- a small slice of a month -- at the price of
    ``days x buckets`` folders.
    """
    day = F.coalesce(F.date_format(F.col(date_col), "yyyy-MM-dd"), F.lit("none"))
    bucket = F.pmod(F.xxhash64(F.col(entity_col)), F.lit(buckets)).cast("string")
    return F.concat(day, F.lit("_b"), bucket)
