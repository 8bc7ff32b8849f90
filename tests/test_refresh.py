"""End-to-end layer refresh on a small clean landing zone, and a gate stopping later writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.plans import refresh, sql_models
from stratus.plans.layout import Layout
from stratus.sources import landing, store

CITIES = ["lock_house", "heron_pond", "dry_dock", "saltern"]


def load(spark, load_id, days, value):
    rows = [
        (f"2024-01-{d:02d}", c, value + d, value - 5.0, float(d % 3), load_id, f"{load_id}-{c}-{d}")
        for d in days
        for c in CITIES
    ]
    return spark.createDataFrame(rows, landing.LANDING_SCHEMA)


def known(spark):
    return spark.createDataFrame([(c,) for c in CITIES], "location string")


def silver_rows(spark, layout):
    cols = ["date", "location", "temperature_2m_max", "ingestion_load_id"]
    return sorted(tuple(r) for r in store.read(spark, layout.silver, cols).collect())


def test_refresh_writes_every_layer_and_latest_load_wins(spark, tmp_path):
    layout = Layout(str(tmp_path / "lake"))
    landing.append_landing(load(spark, "1700000001.5", [1, 2, 3], 10.0), layout.landing)
    landing.append_landing(load(spark, "1700000002.5", [3, 4], 20.0), layout.landing)
    runs = refresh.refresh_all(layout.landing, known(spark), layout)
    assert [r.layer for r in runs] == ["bronze", "silver", "gold"] and all(r.passed for r in runs)
    assert runs[0].row_count == 20 and runs[1].row_count == 16 and runs[2].row_count == 4
    rows = silver_rows(spark, layout)
    assert (dt.date(2024, 1, 3), "heron_pond", 23.0, "1700000002.5") in rows
    gold = spark.read.parquet(layout.gold).filter(F.col("location") == "heron_pond").first()
    assert gold.days_observed == 4 and gold.year_month == "2024-01"
    # A rerun on the same landing leaves the same tables.
    refresh.refresh_all(layout.landing, known(spark), layout)
    assert silver_rows(spark, layout) == rows


def test_failed_landing_gate_stops_every_later_write(spark, tmp_path):
    layout = Layout(str(tmp_path / "lake"))
    landing.append_landing(load(spark, "1700000001.5", [1], 10.0), layout.landing)
    refresh.refresh_all(layout.landing, known(spark), layout)
    before = silver_rows(spark, layout)
    bad = spark.createDataFrame([("2024-01-09", "atlantis", 5.0, 1.0, 0.0, "1700000003.5", "x")], landing.LANDING_SCHEMA)
    landing.append_landing(bad, layout.landing)
    with pytest.raises(refresh.RefreshFailed) as failed:
        refresh.refresh_all(layout.landing, known(spark), layout)
    assert [r.layer for r in failed.value.runs] == ["bronze"] and not failed.value.runs[0].written
    assert spark.read.parquet(layout.bronze).count() == 4
    assert silver_rows(spark, layout) == before


def test_sql_models_create_then_merge(spark, tmp_path):
    layout = Layout(str(tmp_path / "lake"))
    first = load(spark, "1700000001.5", [1, 2], 10.0).withColumn("source_file", F.lit("f")).withColumn(
        "landed_at", F.lit(dt.datetime(2024, 1, 5))
    )
    report = {r.test: r.failures for r in sql_models.run_models(first, known(spark), layout).collect()}
    assert len(report) == 9 and all(v == 0 for v in report.values())
    assert spark.read.parquet(layout.sql_silver).count() == 8
    second = load(spark, "1700000002.5", [2, 3], 30.0).withColumn("source_file", F.lit("f")).withColumn(
        "landed_at", F.lit(dt.datetime(2024, 1, 6))
    )
    sql_models.run_models(first.unionByName(second), known(spark), layout)
    merged = spark.read.parquet(layout.sql_silver)
    assert merged.count() == 12
    assert merged.filter((F.col("date") == "2024-01-02") & (F.col("location") == "dry_dock")).first().temperature_2m_max == 32.0


def test_dataframe_sql_and_streaming_paths_agree(spark, tmp_path):
    from stratus.streaming import jobs

    layout = Layout(str(tmp_path / "lake"))
    landing.append_landing(load(spark, "1700000001.5", [1, 2, 3, 4], 10.0), layout.landing)
    landing.append_landing(load(spark, "1700000002.5", [3, 4, 5], 20.0), layout.landing)
    landing.append_landing(load(spark, "1700000000.5", [5, 6], 30.0), layout.landing)  # an older load landing late
    runs = refresh.refresh_all(layout.landing, known(spark), layout)
    assert all(r.passed for r in runs)
    cols = ["date", "location", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "ingestion_load_id"]
    dataframe_path = sorted(tuple(r) for r in store.read(spark, layout.silver, cols).collect())

    scanned = landing.with_provenance(landing.scan_landing(spark, layout.landing))
    sql_models.run_models(scanned, known(spark), layout)
    sql_path = sorted(tuple(r) for r in store.read(spark, layout.sql_silver, cols).collect())

    tables = jobs.StreamTables(str(tmp_path / "stream"))
    jobs.refresh_on_arrival(spark, layout.landing, known(spark), tables, max_files=2)
    streaming_path = sorted(tuple(r) for r in jobs.latest_state(spark, tables).collect())

    assert dataframe_path == sql_path == streaming_path
    assert len(dataframe_path) == 24
