"""Distributed, gap-free row numbering in a total order.

A plain ``row_number()`` over an unpartitioned window funnels every row
through one task.  Here the rows are range-partitioned on the sort keys and
sorted inside each partition; each row gets its position inside its
partition, and a tiny table of per-partition sizes (one row per partition, so
its size is bounded by the partition count, not by the data) supplies the
offsets.  The numbered frame is checkpointed so both uses see one execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def ordered_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT))
        .checkpoint(eager=True)
    )
    sizes = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        positioned.join(F.broadcast(offsets), on="_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
