"""Rule suites, gates and quarantine reasons on small hand-made rows."""

from __future__ import annotations

import pytest

from stratus.operators import quality

LANDED = "date string, location string, temperature_2m_max double, temperature_2m_min double, precipitation_sum double, load_id string"
GOOD = ("2022-11-17", "harbour_mast", 9.6, 4.1, 7.8, "1668700000.5")


@pytest.fixture
def known(spark):
    cities = ["harbour_mast", "orchard"]
    return spark.createDataFrame([(c,) for c in cities], "location string")


def report(spark, rows, known):
    df = spark.createDataFrame(rows, LANDED)
    return {r.rule: r for r in quality.landing_report(df, known).collect()}


def test_landing_suite_passes_good_rows(spark, known):
    out = report(spark, [GOOD], known)
    assert len(out) == 7 and all(r.success for r in out.values())


@pytest.mark.parametrize(
    "column, value, rule",
    [
        (0, None, "date_not_null"),
        (1, "Orchard ", "location_in_set"),
        (2, 99.9, "temperature_2m_max_between"),
        (4, -0.1, "precipitation_sum_min"),
        (5, None, "load_id_not_null"),
    ],
)
def test_one_broken_value_fails_one_rule(spark, known, column, value, rule):
    broken = (*GOOD[:column], value, *GOOD[column + 1 :])
    out = report(spark, [GOOD, broken, GOOD], known)
    assert {name: r.unexpected_count for name, r in out.items() if not r.success} == {rule: 1}


def test_gate_raises_with_the_report(spark, known):
    df = spark.createDataFrame([GOOD, ("2022-11-18", "lighthouse", 8.0, 3.5, 0.0, "1668700000.5")], LANDED)
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(quality.landing_report(df, known), "landing_weather")
    assert "location_in_set" in str(err.value)


def test_between_bounds_inclusive_nan_fails_null_passes(spark):
    values = [(-90.0,), (60.0,), (None,), (60.01,), (float("nan"),)]
    df = spark.createDataFrame(values, "t double")
    out = quality.column_report(df, [quality.between("t", -90.0, 60.0, "t")]).collect()[0]
    assert out.unexpected_count == 2 and out.element_count == 5


def test_compound_unique_counts_every_copy(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 1)], "k string, v int")
    out = quality.column_report(df, [quality.unique(("k", "v"), "k,v")]).collect()[0]
    assert out.unexpected_count == 3


def test_silver_suite_counts_what_each_rule_is_for(spark):
    rows = [("2019-10-05", "kiln", 17.2, 8.8), ("2019-10-05", "orchard", 9.1, 9.1), ("2019-10-06", "kiln", 12.4, 14.9), ("2019-10-06", "kiln", 60.5, -90.5)]
    out = quality.silver_report(spark.createDataFrame(rows, "date string, location string, temperature_2m_max double, temperature_2m_min double")).collect()
    counts = {"date_location_unique": 2, "temperature_max_ge_min": 1, "temperature_2m_max_between": 1, "temperature_2m_min_between": 1}
    assert len(out) == 6 and {r.rule: r.unexpected_count for r in out if not r.success} == counts


def test_empty_input_passes(spark, known):
    df = spark.createDataFrame([], LANDED)
    out = quality.landing_report(df, known).collect()
    assert len(out) == 7 and all(r.success and r.element_count == 0 for r in out)


def test_quarantine_reasons_are_sorted_and_complete(spark, known):
    rows = [
        ("2024-02-30", "atlantis", 70.0, 80.0, -1.0, None),
        GOOD,
    ]
    df = spark.createDataFrame(rows, LANDED)
    out = {r.location: r.reasons for r in quality.with_reasons(df, known).collect()}
    assert out["harbour_mast"] == []
    assert out["atlantis"] == sorted(
        ["date_valid", "location_in_set", "load_id_not_null", "temperature_2m_max_between",
         "temperature_2m_min_between", "precipitation_sum_min", "temperature_max_ge_min"]
    )


def test_uniqueness_on_fewer_keys_than_the_shared_grouping(spark, known):
    rows = [("2024-01-01", "harbour_mast"), ("2024-01-01", "orchard"), ("2024-01-02", "atlantis")]
    df = spark.createDataFrame(rows, "date string, location string")
    rules = [quality.in_table("location", known, "known"), quality.unique(("date",), "date_unique")]
    out = {r.rule: r.unexpected_count for r in quality.run_suite(df, rules).collect()}
    assert out == {"known": 1, "date_unique": 2}
