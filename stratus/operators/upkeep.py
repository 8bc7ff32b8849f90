"""Table upkeep: file profiles, small-file compaction and version retention.

The planning functions work on metadata tables (one row per live file, one
row per table version) and so scale with the number of files and versions,
not with the data.  :func:`compact_table` performs a planned rewrite on a
partitioned Parquet table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import ensure_checkpoint_dir

SMALL_FILE_BYTES = 384 * 1024 * 1024  # below this a file counts as small
TARGET_FILE_BYTES = 512 * 1024 * 1024  # size a rewrite aims for
MIN_SMALL_FILES = 5  # a partition is rewritten once it holds this many small files
RETENTION_DAYS = 7
RETAIN_LAST = 5


def _ts(value: str | dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def file_profile(files: DataFrame) -> DataFrame:
    """Per table: files, partitions (NULL counts as one), bytes, records, small files and
    the lower median file size (position ceil(files / 2) in ascending order)."""
    per_table = files.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        (F.count_distinct("partition_value") + F.max(F.col("partition_value").isNull().cast("int"))).cast("bigint").alias("partitions"),
        F.sum("file_size_in_bytes").cast("bigint").alias("total_bytes"),
        F.sum("record_count").cast("bigint").alias("total_records"),
        F.count_if(F.col("file_size_in_bytes") < SMALL_FILE_BYTES).cast("bigint").alias("small_files"),
    )
    # Exact lower median from a size histogram: sizes are counted per table
    # first, so the window runs over distinct sizes rather than over files.
    sizes = files.groupBy("table_name", "file_size_in_bytes").agg(F.count(F.lit(1)).alias("_k"))
    running = Window.partitionBy("table_name").orderBy("file_size_in_bytes").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = sizes.withColumn("_cum", F.sum("_k").over(running))
    with_total = cumulative.join(per_table.select("table_name", "files"), "table_name")
    median = (
        with_total.filter(F.col("_cum") >= F.ceil(F.col("files") / 2))
        .groupBy("table_name")
        .agg(F.min("file_size_in_bytes").cast("bigint").alias("median_file_bytes"))
    )
    return per_table.join(median, "table_name", "left")


def compaction_plan(
    files: DataFrame,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
    min_small_files: int = MIN_SMALL_FILES,
) -> DataFrame:
    """Per (table, partition) group: whether it is rewritten and how many files remain.

    A group with at least ``min_small_files`` small files has those files
    replaced by ceil(their bytes / target) files; other files stay.
    """
    small = F.col("file_size_in_bytes") < small_bytes
    groups = files.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("files_before"),
        F.count_if(small).cast("bigint").alias("small_files"),
        F.sum(F.when(small, F.col("file_size_in_bytes")).otherwise(0)).alias("_small_bytes"),
        F.sum("record_count").cast("bigint").alias("records"),
    )
    rewrite = F.col("small_files") >= min_small_files
    rewritten = F.col("files_before") - F.col("small_files") + F.ceil(F.col("_small_bytes") / F.lit(target_bytes))
    return groups.select(
        "table_name",
        "partition_value",
        "files_before",
        "small_files",
        rewrite.alias("rewrite"),
        F.when(rewrite, rewritten).otherwise(F.col("files_before")).cast("bigint").alias("files_after"),
        "records",
    )


def expired_versions(
    versions: DataFrame,
    as_of: str | dt.datetime | Column,
    time_col: str,
    id_col: str,
    partition_cols: Sequence[str] = (),
    retention_days: int = RETENTION_DAYS,
    retain_last: int = RETAIN_LAST,
) -> DataFrame:
    """Versions older than ``as_of - retention_days`` that are not among the ``retain_last`` newest.

    Newest means greatest ``time_col``, ties broken by greater ``id_col``.  The
    newest few per partition are found with a top-k window that Catalyst
    limits before the shuffle; the k-th newest then serves as a threshold, so
    the full history is only scanned and filtered, never sorted per table.
    """
    cutoff = _ts(as_of) - F.make_dt_interval(F.lit(retention_days))
    newest = Window.partitionBy(*partition_cols).orderBy(F.col(time_col).desc(), F.col(id_col).desc())
    top = versions.select(*partition_cols, time_col, id_col, F.row_number().over(newest).alias("_rank")).filter(
        F.col("_rank") <= retain_last
    )
    kth = top.filter(F.col("_rank") == retain_last).select(
        *partition_cols, F.col(time_col).alias("_kth_time"), F.col(id_col).alias("_kth_id")
    )
    if partition_cols:
        joined = versions.join(kth, on=list(partition_cols), how="inner")
    else:
        # One threshold for the whole history: a single small row, read as literals.
        row = kth.first()
        if row is None:
            return versions.limit(0)
        joined = versions.select("*", F.lit(row["_kth_time"]).alias("_kth_time"), F.lit(row["_kth_id"]).alias("_kth_id"))
    older_than_kth = (F.col(time_col) < F.col("_kth_time")) | (
        (F.col(time_col) == F.col("_kth_time")) & (F.col(id_col) < F.col("_kth_id"))
    )
    return joined.filter(older_than_kth & (F.col(time_col) < cutoff)).drop("_kth_time", "_kth_id")


def lineage(snapshots: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Mark each table's current snapshot and its ancestors, with their depth.

    The current snapshot is the newest by ``committed_at`` (ties: greater id).
    Ancestors are found by pointer doubling: round k knows every ancestor
    closer than 2^k and the 2^k-th ancestor of every snapshot, so a chain of
    length L takes about log2(L) rounds of joins instead of L.  Each round is
    checkpointed to keep the plan short.
    """
    spark = snapshots.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = snapshots.select("table_name", "snapshot_id", "parent_id")
    # Parents naming no snapshot of the same table end the chain.
    valid_parent = nodes.alias("c").join(
        nodes.select(F.col("table_name").alias("_t"), F.col("snapshot_id").alias("_p")),
        (F.col("c.table_name") == F.col("_t")) & (F.col("c.parent_id") == F.col("_p")),
        "left",
    )
    jump = valid_parent.select(
        F.col("c.snapshot_id").alias("node"), F.col("_p").alias("up")
    ).filter(F.col("up").isNotNull())
    newest = Window.partitionBy("table_name").orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())
    current = snapshots.select("snapshot_id", F.row_number().over(newest).alias("_r")).filter(F.col("_r") == 1)
    # found: (node, depth) pairs on some lineage; frontier: nodes found in the last round.
    found = current.select(F.col("snapshot_id").alias("node"), F.lit(0).alias("depth")).checkpoint()
    step = 1
    for _ in range(max_rounds):
        reached = found.join(jump, "node").select(F.col("up").alias("node"), (F.col("depth") + step).alias("depth"))
        fresh = reached.join(found, "node", "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        found = found.unionByName(fresh).checkpoint()
        jump = (
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.up") == F.col("b.node"))
            .select(F.col("a.node").alias("node"), F.col("b.up").alias("up"))
            .checkpoint()
        )
        step *= 2
    on = found.select(F.col("node").alias("snapshot_id"), F.col("depth").cast("int").alias("depth"))
    return snapshots.select("table_name", "snapshot_id").join(on, "snapshot_id", "left").select(
        "table_name", "snapshot_id", F.col("depth").isNotNull().alias("on_lineage"), "depth"
    )


def maintenance_report(
    snapshots: DataFrame,
    files: DataFrame,
    as_of: str | dt.datetime | Column,
) -> DataFrame:
    """Per table: snapshots, snapshots expired, live files and files a compaction rewrites."""
    expired = expired_versions(snapshots, as_of, "committed_at", "snapshot_id", ("table_name",))
    snap = snapshots.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("snapshots"))
    exp = expired.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("snapshots_expired"))
    plan = compaction_plan(files)
    fil = plan.groupBy("table_name").agg(
        F.sum("files_before").cast("bigint").alias("files"),
        F.sum(F.when(F.col("rewrite"), F.col("small_files")).otherwise(0)).cast("bigint").alias("files_rewritten"),
    )
    zero = F.lit(0).cast("bigint")
    joined = snap.join(exp, "table_name", "left").join(fil, "table_name", "full")
    return joined.select(
        "table_name",
        F.coalesce("snapshots", zero).alias("snapshots"),
        F.coalesce("snapshots_expired", zero).alias("snapshots_expired"),
        F.coalesce("files", zero).alias("files"),
        F.coalesce("files_rewritten", zero).alias("files_rewritten"),
    )


# ------------------------------------------------------------------ compaction on disk


def stored_files(spark, path: str) -> DataFrame:
    """Live files of a partitioned Parquet table: ``file_path, partition_value,
    file_size_in_bytes, record_count``.  Only file metadata and footers are read."""
    from stratus.sources import store

    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        F.col(store.PARTITION_COL).cast("string").alias("partition_value"),
        F.col("_metadata.file_size").alias("file_size_in_bytes"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))


def compact_table(
    spark,
    path: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
    min_small_files: int = MIN_SMALL_FILES,
) -> DataFrame:
    """Rewrite the fragmented partitions of a partitioned Parquet table; rows do not change.

    A partition holding at least ``min_small_files`` small files is replaced as a
    whole by the planned number of even files, each written by one task; other
    partitions are not read.  Returns the plan with the file count actually found
    after the rewrite.
    """
    from stratus.sources import store

    ensure_checkpoint_dir(spark)
    before = stored_files(spark, path).withColumn("table_name", F.lit(path))
    plan = compaction_plan(before, small_bytes, target_bytes, min_small_files).checkpoint(eager=True)
    # One row per rewritten partition: the number of its first file among all new files.
    earlier = Window.orderBy("partition_value").rowsBetween(Window.unboundedPreceding, -1)
    chosen = plan.filter("rewrite").select(
        F.col("partition_value").alias(store.PARTITION_COL),
        F.col("files_after").alias("_files"),
        F.coalesce(F.sum("files_after").over(earlier), F.lit(0)).alias("_first"),
    )
    total = chosen.agg(F.sum("_files")).first()[0]
    if total:
        data = spark.read.option("mergeSchema", "true").parquet(path)
        target = F.col("_first") + F.pmod(F.xxhash64(*data.columns), F.col("_files"))
        placed = data.join(chosen, store.PARTITION_COL).repartitionById(int(total), target.cast("int")).select(data.columns)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(store.PARTITION_COL).parquet(path)
    after = stored_files(spark, path).groupBy("partition_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("files_found"), F.sum("record_count").cast("bigint").alias("records_found")
    )
    return plan.join(after, "partition_value", "left").select(
        "partition_value", "files_before", "small_files", "rewrite", "files_after", "files_found", "records", "records_found"
    )


def compact_unpartitioned(
    spark,
    path: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
    min_small_files: int = MIN_SMALL_FILES,
) -> dict:
    """Rewrite an unpartitioned Parquet table into the planned number of files when it
    holds at least ``min_small_files`` small files; rows do not change."""
    from stratus.sources import store

    def files() -> DataFrame:
        name, size = F.col("_metadata.file_path"), F.col("_metadata.file_size")
        return spark.read.parquet(path).groupBy(name.alias("file_path"), size.alias("file_size_in_bytes")).agg(F.count(F.lit(1)).alias("record_count"))

    whole = files().select("*", F.lit(path).alias("table_name"), F.lit(None).cast("string").alias("partition_value"))
    plan = compaction_plan(whole, small_bytes, target_bytes, min_small_files).first()
    if plan is None:  # a table without rows
        return {"files_before": 0, "small_files": 0, "records": 0, "rewrite": False, "files_after": 0, "records_after": 0}
    if plan["rewrite"]:
        store.replace(spark.read.parquet(path), path, plan["files_after"])
    after = files().agg(F.count(F.lit(1)).alias("files"), F.sum("record_count").alias("records")).first()
    return {name: plan[name] for name in ("files_before", "small_files", "records", "rewrite")} | {
        "files_after": after["files"], "records_after": after["records"]
    }
