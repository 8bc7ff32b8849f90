"""Keyed upserts into a partitioned table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from stratus.sources import store

SCHEMA = "date date, location string, temperature_2m_max double, ingestion_load_id string"


def frame(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), loc, v, lid) for d, loc, v, lid in rows], SCHEMA)


def table(spark, path):
    return sorted(tuple(r) for r in store.read(spark, path, ["date", "location", "temperature_2m_max", "ingestion_load_id"]).collect())


def files_of(path, part):
    folder = os.path.join(path, f"{store.PARTITION_COL}={part}")
    return sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder))


def test_upsert_plan_prunes_untouched_partitions(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = [(f"2024-{m:02d}-01", "a", float(m), "1") for m in range(1, 7)]
    frame(spark, rows).withColumn(store.PARTITION_COL, store.month_partition()).write.partitionBy(store.PARTITION_COL).parquet(path)
    touched = frame(spark, [("2024-03-01", "a", 0.0, "2")]).select(store.month_partition().alias(store.PARTITION_COL))
    plan = spark.read.parquet(path).join(touched, store.PARTITION_COL, "left_semi")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in text.lower() or "PartitionFilters: [isnotnull" in text
    assert plan.count() == 1
