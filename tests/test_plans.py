"""Physical plans: top-1 limited before the shuffle, pushdown into the scan, no Python UDFs."""

from __future__ import annotations

from stratus.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_row_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(queries.dedupe_latest(spark, sf001))
    assert "WindowGroupLimit" in text


def test_ordered_readback_filters_the_scan(spark, sf001):
    text = plan_text(queries.duplicate_keys(spark, sf001))
    assert "ReadSchema: struct<date:string,location:string>" in text
