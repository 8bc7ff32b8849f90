"""Value history, climate report, repairs, exact compaction and the daily chain."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stratus.operators import upkeep
from stratus.plans import daily, queries
from stratus.sources import landing, store


def test_values_still_in_force_are_the_latest_daily_values(spark, odd):
    now = queries.daily_value_history(spark, odd).where("valid_to IS NULL").select("date", "location", *landing.METRICS)
    latest = queries.dedupe_latest(spark, odd).where("date IS NOT NULL").select(now.columns)
    assert now.count() == latest.count() and now.exceptAll(latest).isEmpty()


def test_compaction_leaves_the_planned_files_and_a_second_run_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = spark.range(60_000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") % 6 < 5, "hot").otherwise("small").alias(store.PARTITION_COL))
    rows.repartition(60).write.partitionBy(store.PARTITION_COL).parquet(path)
    sizes = {"small_bytes": 384 * 1024, "target_bytes": 512 * 1024}
    first = {r.partition_value: r for r in upkeep.compact_table(spark, path, **sizes).collect()}
    assert first["hot"].files_found > 1 and all(r.files_found == r.files_after < r.files_before for r in first.values())
    assert all(r.records == r.records_found for r in first.values())
    assert not any(r.rewrite for r in upkeep.compact_table(spark, path, **sizes).collect())
    assert spark.read.parquet(path).select("id").distinct().count() == 60_000
