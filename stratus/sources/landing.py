"""The landing zone: append-only gzip JSON-lines files, one folder per entity.

Loads are appended with Spark's file writer, whose commit protocol publishes
a job's files only when every task succeeded, so a failed write fails the
whole load and leaves nothing half-landed.  Scans read every data file under
the root with one explicit schema -- no inference -- and skip bookkeeping
folders (names starting with ``_`` or ``.``).
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from stratus.functions.columns import METRICS, path_safe
from stratus.session import new_workspace

LANDING_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("location", StringType()),
        *[StructField(m, DoubleType()) for m in METRICS],
        StructField("load_id", StringType()),
        StructField("row_id", StringType()),
    ]
)
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

# Lines may carry where and when they first arrived; the file tells it for those that don't.
ARRIVAL_SCHEMA = StructType([*LANDING_SCHEMA.fields, StructField("source_file", StringType()), StructField("landed_at", TimestampType())])
# Timestamp text in landing lines, with microseconds and zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Name of the per-entity folders: daily_weather=<entity or its hash>.
ENTITY_FOLDER = "daily_weather"

# A gzip file is read by one task, so a large load is cut into files of this many lines.
FILE_RECORDS = 100_000

# Spark's driver keeps an entry for every file of a scan, so a landing zone of more files is read in several scans.
FILES_PER_SCAN = 50_000


def append_landing(rows: DataFrame, root: str, entity_col: str = "location") -> None:
    """Append rows to ``root`` as gzip JSON lines, one folder per entity.

    The folder is derived from a copy of the entity column (made path-safe),
    so the entity value itself stays in every line unchanged -- NULL, odd
    case, spaces and long names included.  ``source_file`` and ``landed_at`` are kept where
    the rows have them.  Append only: nothing already under
    ``root`` is removed or rewritten.
    """
    arrival = [name for name in ("source_file", "landed_at") if name in rows.columns]
    (
        rows.select(*LANDING_COLUMNS, *arrival, path_safe(F.col(entity_col)).alias(ENTITY_FOLDER))
        .hint("rebalance", ENTITY_FOLDER)  # splits an entity that holds many rows over several tasks
        .write.mode("append")
        .option("maxRecordsPerFile", FILE_RECORDS)
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy(ENTITY_FOLDER)
        .json(root)
    )


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def scan_landing(
    spark: SparkSession, root: str | list[str], schema: StructType = LANDING_SCHEMA, missing_ok: bool = False
) -> DataFrame:
    """Every line of every data file under ``root`` (a folder, or several paths), parsed with ``schema``.

    A broken line gives a row of NULLs, unknown fields are ignored and a
    value of the wrong type is NULL.  Entity folders are not turned into
    columns.  With ``missing_ok`` a landing zone that does not exist yet
    (a first run) reads as no rows.
    """
    if missing_ok and not folder_exists(spark, root):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(root)
    )


def with_provenance(scanned: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Add ``_bronze_ingested_at`` (the run time) and ``_bronze_source_file`` (the file read)."""
    stamp = run_time if run_time is not None else F.current_timestamp()
    return scanned.select(
        "*",
        stamp.alias("_bronze_ingested_at"),
        F.col("_metadata.file_path").alias("_bronze_source_file"),
    )


def _scan_groups(spark: SparkSession, root: str) -> Iterator[list[str]]:
    """Folders and files right under ``root``, in groups of :data:`FILES_PER_SCAN` data files or one larger folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    found, group, files = fs.listStatusIterator(jpath), [], 0
    while found.hasNext():
        entry = found.next()
        path, name = entry.getPath(), entry.getPath().getName()
        if name.startswith(("_", ".")) or (entry.isFile() and not name.endswith(".gz")):
            continue
        more = fs.getContentSummary(path).getFileCount() if entry.isDirectory() else 1
        if group and files + more > FILES_PER_SCAN:
            yield group
            group, files = [], 0
        group.append(path.toString())
        files += more
    if group:
        yield group


def scan_many_files(spark: SparkSession, root: str, schema: StructType = LANDING_SCHEMA) -> DataFrame:
    """:func:`scan_landing` with provenance, for a landing zone of any number of small files.

    Files are read some folders at a time into one table in a folder of its own, so the driver never holds
    the list of all files.  All rows have the time at which the scan began.
    """
    began = F.timestamp_micros(F.lit(time.time_ns() // 1000))
    table = new_workspace(spark, "scan")
    empty = spark.createDataFrame([], schema)
    with_columns = empty.select("*", began.alias("_bronze_ingested_at"), F.lit("").alias("_bronze_source_file"))
    for paths in _scan_groups(spark, root):
        # Rebalancing joins the rows of many small files into few files.
        with_provenance(scan_landing(spark, paths, schema), began).hint("rebalance").write.mode("append").parquet(table)
    return spark.read.schema(with_columns.schema).parquet(table) if folder_exists(spark, table) else with_columns


def with_arrival(scanned: DataFrame) -> DataFrame:
    """Rows scanned with :data:`ARRIVAL_SCHEMA`, the file's path and time standing in where a line has none."""
    return scanned.select(
        *LANDING_COLUMNS,
        F.coalesce(F.col("source_file"), F.col("_metadata.file_path")).alias("source_file"),
        F.coalesce(F.col("landed_at"), F.col("_metadata.file_modification_time")).alias("landed_at"),
    )


def scan_arrivals(spark: SparkSession, root: str, run_time: Column | None = None) -> DataFrame:
    """Every landed row with its first arrival, and with the provenance that bronze keeps."""
    scanned = with_provenance(scan_landing(spark, root, ARRIVAL_SCHEMA), run_time)
    return scanned.withColumns(
        {
            "source_file": F.coalesce("source_file", "_bronze_source_file"),
            "landed_at": F.coalesce(F.col("landed_at"), F.col("_metadata.file_modification_time")),
        }
    )
