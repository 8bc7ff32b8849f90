"""On-demand upkeep of a deployment's stored layers, run outside the daily refresh.

Partitioned silver tables are compacted partition by partition; bronze and
gold are rewritten whole when fragmented.  Every rewrite is checked to keep
the row count.  The landing zone is never touched: its files are the
history that cursors and refreshes read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from stratus.operators import upkeep
from stratus.plans.layout import Layout
from stratus.sources import store

REPORT_SCHEMA = StructType(
    [
        StructField("table", StringType()),
        StructField("files_before", LongType()),
        StructField("small_files", LongType()),
        StructField("rewritten", BooleanType()),
        StructField("files_after", LongType()),
        StructField("records", LongType()),
        StructField("records_after", LongType()),
    ]
)


class CompactionChangedRows(RuntimeError):
    """A rewrite did not keep the table's row count."""


def maintain(spark: SparkSession, layout: Layout, **thresholds) -> DataFrame:
    """Compact every stored layer of ``layout`` that exists; one report row per table."""
    rows = []
    for name, path in (("silver", layout.silver), ("sql_silver", layout.sql_silver)):
        if not store.exists(spark, path):
            continue
        plan = upkeep.compact_table(spark, path, **thresholds)
        t = plan.agg(
            F.sum("files_before"), F.sum("small_files"), F.max(F.col("rewrite").cast("int")),
            F.sum("files_found"), F.sum("records"), F.sum("records_found"),
        ).first()
        rows.append((name, t[0], t[1], bool(t[2]), t[3], t[4], t[5]))
    for name, path in (("bronze", layout.bronze), ("gold", layout.gold), ("sql_gold", layout.sql_gold)):
        if not store.exists(spark, path):
            continue
        r = upkeep.compact_unpartitioned(spark, path, **thresholds)
        rows.append((name, r["files_before"], r["small_files"], r["rewrite"], r["files_after"], r["records"], r["records_after"]))
    for row in rows:
        if row[5] != row[6]:
            raise CompactionChangedRows(f"{row[0]}: {row[5]} rows before, {row[6]} after")
    return spark.createDataFrame(rows, REPORT_SCHEMA)
