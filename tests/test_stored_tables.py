"""Stored layer tables: replacing, creating, merging and landing without losing rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import approx
from stratus.plans import refresh
from stratus.plans.layout import Layout
from stratus.sources import landing, store
from stratus.streaming import jobs


def silver(spark, *rows):
    return spark.createDataFrame(rows, "day string, location string, temperature_2m_max double, updated_at string").select(
        F.to_date("day").alias("date"), "location", "temperature_2m_max", "updated_at"
    )


def test_a_failed_replace_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "gold")
    store.replace(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        store.replace(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    store.replace(spark.read.parquet(path).where("id > 2"), path)  # a table may be replaced by its own rows
    assert spark.read.parquet(path).count() == 2


def test_a_large_location_lands_in_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "FILE_RECORDS", 100)
    rows = spark.range(450).select(
        F.lit("2024-01-01").alias("date"), F.lit("hot").alias("location"), *[F.lit(1.0).alias(name) for name in landing.METRICS],
        F.lit("1.5").alias("load_id"), F.col("id").cast("string").alias("row_id"),
    )
    landing.append_landing(rows, str(tmp_path / "landing"))
    assert len(list((tmp_path / "landing" / "daily_weather=hot").glob("*.json.gz"))) >= 5
    assert landing.scan_landing(spark, str(tmp_path / "landing")).count() == 450


def weather_service(log, fails=None):
    """A stand-in for the weather service, which notes every request in a file and may fail for one place."""

    def answer(url):
        with open(log, "a") as requests:
            requests.write(url + "\n")
        if fails and f"latitude={fails}&" in url:
            return 503, "busy"
        return 200, '{"daily": {"time": ["2024-01-01"], "temperature_2m_max": [1.5], "temperature_2m_min": [0.5], "precipitation_sum": [0.0]}}'

    return answer


def test_equal_load_ids_are_settled_by_arrival_through_landing_and_bronze(spark, tmp_path):
    layout = Layout(str(tmp_path))
    rows = [("2024-01-01", "a", value, 0.0, 0.0, "1.5", key, file, at) for value, key, file, at in (
        (1.0, "z", "z", dt.datetime(2024, 1, 2)), (2.0, "a", "a", dt.datetime(2024, 1, 3, 0, 0, 0, 5)), (3.0, "y", "y", dt.datetime(2024, 1, 3, 0, 0, 0, 4)))]
    landing.append_landing(spark.createDataFrame(rows, landing.ARRIVAL_SCHEMA), layout.landing)
    refresh.refresh_all(layout.landing, spark.createDataFrame([("a",)], "location string"), layout)
    assert [r.temperature_2m_max for r in store.read(spark, layout.silver).collect()] == [2.0]


def test_a_first_batch_without_good_rows_leaves_an_empty_lake(spark, tmp_path):
    rows = spark.createDataFrame([("2024-01-01", "nowhere", 1.0, 0.0, 0.0, "1.5", "r")], landing.LANDING_SCHEMA)
    landing.append_landing(rows, str(tmp_path / "landing"))
    tables, known = jobs.StreamTables(str(tmp_path / "lake")), spark.createDataFrame([("a",)], "location string")
    jobs.refresh_on_arrival(spark, str(tmp_path / "landing"), known, tables)
    assert not store.exists(spark, tables.daily) and not store.exists(spark, tables.gold)
    landing.append_landing(rows.withColumn("location", F.lit("a")), str(tmp_path / "landing"))
    jobs.refresh_on_arrival(spark, str(tmp_path / "landing"), known, tables)
    assert jobs.latest_state(spark, tables).count() == jobs.monthly_state(spark, tables).count() == 1


def test_replace_keeps_the_old_rows_until_new_ones_are_complete(spark, tmp_path):
    flat, path = str(tmp_path / "flat"), str(tmp_path / "table")
    spark.range(5).write.parquet(flat)
    assert store.replace(spark.read.parquet(flat).where("id > 2"), flat) == 2 and spark.read.parquet(flat).count() == 2
    assert store.replace(spark.range(5), path, files=3) == 5
    assert store.replace(store.read(spark, path).where("id > 9"), path) == 0 and store.read(spark, path).count() == 0


def test_distinct_counts_stay_within_five_percent(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") < 300, "small").when(F.col("id") < 9_000, "middle").otherwise("large").alias("load"), (F.col("id") % 40_000).alias("row"))
    exact = {r.load: r.n for r in rows.groupBy("load").agg(F.countDistinct("row").alias("n")).collect()}
    for r in approx.distinct_per_group(rows, "load", "row").collect():
        assert abs(r.approx_distinct_rows - exact[r.load]) <= 0.05 * exact[r.load]
