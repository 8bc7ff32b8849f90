"""Cleaning, latest-load dedupe and the monthly summary on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import clean, dedupe

LANDED = "date string, location string, temperature_2m_max double, temperature_2m_min double, precipitation_sum double, load_id string, row_id string, source_file string, landed_at timestamp"
T0 = dt.datetime(2024, 1, 5, 3, 0, 0)


def landed(spark, rows):
    full = [r + (f"r{i}", "f", T0) if len(r) == 6 else r for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LANDED)


def test_a_later_load_replaces_the_whole_row(spark):
    first = ("2023-07-30", "quarry_hut", 31.4, 17.9, 12.5, "1690700000.25")
    second = ("2023-07-30", "quarry_hut", 30.2, None, None, "1690790000.5")
    other = ("2023-07-30", "mill_pond", 22.0, 11.0, 0.4, "1690700000.25")
    out = {r.location: tuple(r)[2:] for r in dedupe.dedupe_latest(landed(spark, [second, other, first])).collect()}
    assert out == {"quarry_hut": (30.2, None, None, "1690790000.5"), "mill_pond": (22.0, 11.0, 0.4, "1690700000.25")}


def test_load_ids_compare_as_text_and_null_metrics_stay(spark):
    rows = [
        ("2024-01-01", "a", 1.0, 0.0, 0.0, "10"),
        ("2024-01-01", "a", None, 0.0, 0.0, "9"),
        ("2024-01-02", "a", 1.0, 0.0, 0.0, None),
        ("2024-01-02", "a", 2.0, 0.0, 0.0, "1"),
    ]
    out = {r.date: r for r in dedupe.dedupe_latest(landed(spark, rows)).collect()}
    assert out[dt.date(2024, 1, 1)].ingestion_load_id == "9"
    assert out[dt.date(2024, 1, 1)].temperature_2m_max is None
    assert out[dt.date(2024, 1, 2)].ingestion_load_id == "1"


def test_ties_break_on_arrival_then_file_then_row(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        ("2024-01-01", "a", 1.0, 0.0, 0.0, "1", "r1", "f1", T0),
        ("2024-01-01", "a", 2.0, 0.0, 0.0, "1", "r2", "f1", later),
        ("2024-01-02", "a", 3.0, 0.0, 0.0, "1", "r1", "f1", T0),
        ("2024-01-02", "a", 4.0, 0.0, 0.0, "1", "r1", "f2", T0),
    ]
    out = {r.date: r.temperature_2m_max for r in dedupe.dedupe_latest(landed(spark, rows)).collect()}
    assert out == {dt.date(2024, 1, 1): 2.0, dt.date(2024, 1, 2): 4.0}


def test_dedupe_is_idempotent(spark):
    rows = [("2024-01-01", "a", 1.0, 0.0, 0.0, "1"), ("2024-01-01", "a", 2.0, 0.0, 0.0, "2")]
    once = dedupe.dedupe_latest(landed(spark, rows))
    again = once.select(
        F.col("date").cast("string").alias("date"), "location", "temperature_2m_max", "temperature_2m_min",
        "precipitation_sum", F.col("ingestion_load_id").alias("load_id"), F.lit("r").alias("row_id"),
        F.lit("f").alias("source_file"), F.lit(T0).alias("landed_at"),
    )
    assert sorted(dedupe.dedupe_latest(again).collect()) == sorted(once.collect())


def test_null_keys_dropped_before_cast_and_bad_dates_become_null(spark):
    days = ["2019-11-30", None, "30.11.2019", "2019-11-31", "2019-12-01 ", "20191201", "\u0662019-12-01"]
    rows = [(day, "tide_gauge", 7.5, 6.25, 1.75, "1575200000.5") for day in days] + [("2019-12-02", None, 3.5, 3.25, 0.0, "1575200000.5")]
    df = landed(spark, rows)
    assert clean.drop_null_keys(df).count() == 6
    dates = [r.date for r in clean.typed_projection(df).collect()]
    assert sorted(filter(None, dates)) == [dt.date(2019, 11, 30), dt.date(2019, 12, 1)] and len(dates) == 6


def daily(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), loc, a, b, c) for d, loc, a, b, c in rows],
        "date date, location string, temperature_2m_max double, temperature_2m_min double, precipitation_sum double",
    )


def test_retry_audit_fingerprint(spark):
    from stratus.operators import loads

    def file(name, rows):
        return [(d, "a", v, 0.0, 0.0, "1", rid, name, T0) for d, v, rid in rows]

    base = [("2024-01-01", 1.0, "r1"), ("2024-01-02", None, "r2")]
    rows = (
        file("x.0.jsonl.gz", base)
        + file("x.0.retry.jsonl.gz", list(reversed(base)))  # same lines, other order
        + file("y.0.jsonl.gz", base)
        + file("y.0.retry.jsonl.gz", [("2024-01-01", 1.0, "r1"), ("2024-01-02", 0.0, "r2")])  # one value changed
        + file("z.0.jsonl.gz", base)
        + file("z.0.retry.jsonl.gz", base + base[:1])  # a line read twice
        + file("w.0.jsonl.gz", [("2024-01-01", None, "r1")])
        + file("w.0.retry.jsonl.gz", [("2024-01-01", None, None)])  # NULL row id
        + file("v.0.retry.jsonl.gz", base)  # original never landed
    )
    out = {r.retry_file[0]: r for r in loads.retry_file_audit(spark.createDataFrame(rows, LANDED)).collect()}
    assert out["x"].identical and not out["y"].identical and not out["z"].identical and not out["w"].identical
    assert out["v"].original_rows is None and not out["v"].identical
