"""Row-level gating: pass good landed rows on, quarantine bad ones with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import dedupe, merge, quality, repair
from stratus.plans.layout import Layout


class RowCountMismatch(RuntimeError):
    """Accepted plus quarantined rows do not add up to the input."""


def gate_rows(landed: DataFrame, known_locations: DataFrame, layout: Layout) -> DataFrame:
    """Split landed rows into accepted and quarantined tables in one write.

    Rows are written once into a table partitioned by outcome
    (``outcome=accepted`` continues to silver, ``outcome=quarantined`` is the
    quarantine with its reasons).  The job then checks that the two parts add
    up to the input and returns the quarantine summary per (row_id, source_file).
    """
    spark = landed.sparkSession
    flagged = quality.split_by_rules(landed, known_locations)
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("quarantined"))
    table = layout.root + "/gated/landing_rows"
    gated = flagged.withColumn("outcome", outcome).drop("accepted").hint("rebalance", "outcome")
    gated.write.mode("overwrite").partitionBy("outcome").parquet(table)
    stored = spark.read.parquet(table)
    counts = {r["outcome"]: r["n"] for r in stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = landed.count()
    if sum(counts.values()) != expected:
        raise RowCountMismatch(f"accepted and quarantined rows {counts} do not add up to {expected}")
    rejected = stored.filter(F.col("outcome") == "quarantined")
    return quality.quarantine_summary(rejected)


def repair_quarantine(spark: SparkSession, known_locations: DataFrame, layout: Layout) -> DataFrame:
    """Mend quarantined rows where text or path settle their keys, and merge them into silver.

    The outcome is written beside the quarantine, partitioned by ``status``: what is still
    rejected stays there with its reasons.  Repaired rows reach silver by the version guard,
    so they never replace a row of a newer load.  Landing files are not touched.
    """
    stored = spark.read.parquet(layout.root + "/gated/landing_rows").filter(F.col("outcome") == "quarantined")
    outcome = layout.root + "/gated/repairs"
    repair.repair_rows(stored.drop("outcome"), known_locations).write.mode("overwrite").partitionBy("status").parquet(outcome)
    judged = spark.read.parquet(outcome)
    mended = judged.filter(F.col("status") == "repaired").drop("status", "reasons")
    merge.upsert(dedupe.merge_source(mended), layout.silver, version_col="ingestion_load_id", check_unique=False)
    return judged
