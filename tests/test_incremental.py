"""Refreshing from newly landed rows only, catalog tables, withdrawn loads and tests across layers."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from stratus.operators import quality
from stratus.plans import layer_tests, queries
from stratus.sources import catalog, landing


def rows(frame, columns=None):
    """All rows as text, in which NaN equals NaN."""
    return sorted(str(tuple(r)) for r in frame.select(columns or frame.columns).collect())


def at(day):
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def test_queries_of_failing_rows_join_a_suite(spark, sf001):
    silver, tables = spark.read.parquet(f"{sf001}/daily_weather.parquet"), [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("landing_rows", "loads", "locations")]
    tests = layer_tests.layer_tests(tables[0], silver, *tables[1:])
    passed = quality.FailingRows("nothing_wrong", silver.limit(0).select("date", "location", "ingestion_load_id"))
    report = {r.rule: r for r in layer_tests.layer_report(silver, [*tests, passed]).collect()}
    failures = {r.test: r["count"] for r in queries.layer_test_failures(spark, sf001).groupBy("test").count().collect()}
    assert len(report) == 12 and report["nothing_wrong"].success and report["date_location_unique"].success
    assert {test.name: report[test.name].unexpected_count for test in tests} == {test.name: failures.get(test.name, 0) for test in tests}
    with pytest.raises(ValueError, match="by group"):
        quality.run_suite(silver, [passed], group_by=["location"])
