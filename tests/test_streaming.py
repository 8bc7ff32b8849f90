"""Streaming jobs: exactly-once file processing across restarts and late, older loads."""

from __future__ import annotations

import os

from stratus.sources import landing
from stratus.streaming import jobs


def landed(spark, load_id, days, value):
    rows = [(f"2024-02-{d:02d}", "a", value, value - 1.0, 0.0, load_id, f"{load_id}-{d}") for d in days]
    return spark.createDataFrame(rows, landing.LANDING_SCHEMA)


def batch_folders(tables):
    return sorted(p for p in os.listdir(tables.keyed) if p.startswith("batch="))


def test_restart_reads_no_file_twice(spark, tmp_path):
    root = str(tmp_path / "landing")
    tables = jobs.StreamTables(str(tmp_path / "stream"))
    landing.append_landing(landed(spark, "2", [1, 2], 5.0), root)
    jobs.stream_cursor(spark, root, tables)
    first = batch_folders(tables)
    jobs.stream_cursor(spark, root, tables)  # nothing new: no batch runs
    assert batch_folders(tables) == first
    landing.append_landing(landed(spark, "3", [3], 6.0), root)
    jobs.stream_cursor(spark, root, tables)
    assert len(batch_folders(tables)) == len(first) + 1
    state = jobs.cursor_state(spark, tables).collect()[0]
    assert state.rows == 3 and str(state.last_value) == "2024-02-03"


def test_late_older_load_never_replaces_newer_rows(spark, tmp_path):
    root = str(tmp_path / "landing")
    tables = jobs.StreamTables(str(tmp_path / "stream"))
    landing.append_landing(landed(spark, "20", [1, 2], 9.0), root)
    jobs.stream_latest(spark, root, tables)
    landing.append_landing(landed(spark, "100", [2, 3], 1.0), root)  # "100" < "20" as text: older
    jobs.stream_latest(spark, root, tables)
    out = {str(r.date): (r.ingestion_load_id, r.temperature_2m_max) for r in jobs.latest_state(spark, tables).collect()}
    assert out == {"2024-02-01": ("20", 9.0), "2024-02-02": ("20", 9.0), "2024-02-03": ("100", 1.0)}


def test_rows_of_a_batch_are_gated_and_written_by_several_tasks(spark, tmp_path):
    tables = jobs.StreamTables(str(tmp_path / "stream"))
    days = spark.range(1, 29).selectExpr("format_string('2024-02-%02d', id) AS date", "'a' AS location", "5.0D AS temperature_2m_max", "4.0D AS temperature_2m_min")
    batch = days.selectExpr("*", "0.0D AS precipitation_sum", "'1' AS load_id", "date AS row_id", "'f' AS source_file", "timestamp'2024-03-01' AS landed_at")
    accepted = jobs.gate_batch(batch.repartition(4), spark.range(1).selectExpr("'a' AS location"), tables, 0)
    assert accepted.count() == 28 and len(accepted.inputFiles()) == 4
