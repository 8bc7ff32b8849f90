"""Data-quality rules and gates.

A suite is a list of rules evaluated over a whole DataFrame in one pass: all
row rules become conditional counts of a single aggregate, and rules that need
a grouping (uniqueness, membership in a reference table) share one keyed
pre-aggregation whose partial aggregates are combined before the shuffle.
Only the report -- one row per rule, or per group and rule -- ever reaches the
driver.  A gate collects that report and raises when any rule failed; no input
row is dropped or changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import (
    MAX_PLAUSIBLE_TEMP_C,
    MIN_PLAUSIBLE_TEMP_C,
    PRECIPITATION,
    TEMPERATURE_MAX,
    TEMPERATURE_MIN,
    iso_day,
)


@dataclass(frozen=True)
class RowRule:
    """A rule judged row by row: ``unexpected`` is true when the row breaks it."""

    name: str
    unexpected: Column


@dataclass(frozen=True)
class UniqueRule:
    """Every row whose column tuple occurs more than once is a violation."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class InSetRule:
    """Non-NULL values must equal a value of ``members`` (one column) exactly."""

    name: str
    column: str
    members: DataFrame


@dataclass(frozen=True)
class FailingRows:
    """A test that is a query of its own: every row it returns is a failure."""

    name: str
    rows: DataFrame


Rule = RowRule | UniqueRule | InSetRule | FailingRows


class QualityGateError(ValueError):
    """Raised by a gate when a rule fails; carries the collected report."""

    def __init__(self, suite: str, report: list) -> None:
        failed = [r["rule"] for r in report if not r["success"]]
        super().__init__(f"{suite or 'gate'}: {len(failed)} of {len(report)} rules broken ({', '.join(failed)})")
        self.suite = suite
        self.report = report


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- rule builders


def not_null(column: str, name: str | None = None) -> RowRule:
    """NULL fails; NaN, empty and blank strings pass."""
    return RowRule(name or f"{column}_not_null", F.col(column).isNull())


def between(column: str, low: float | None, high: float | None, name: str | None = None) -> RowRule:
    """Inclusive range with optional bounds; NaN fails, NULL passes."""
    c = F.col(column)
    bad = F.isnan(c)
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return RowRule(name or f"{column}_between", bad)


def in_values(column: str, values: Sequence[str], name: str | None = None) -> RowRule:
    """Membership in a short literal list; NULL passes."""
    c = F.col(column)
    return RowRule(name or f"{column}_in_set", c.isNotNull() & ~c.isin(list(values)))


def in_table(column: str, members: DataFrame, name: str | None = None) -> InSetRule:
    """Membership in a reference table column, which may be large; NULL passes."""
    return InSetRule(name or f"{column}_in_set", column, members)


def column_pair_ge(a: str, b: str, or_equal: bool = True, name: str | None = None) -> RowRule:
    """``a >= b`` (or ``a > b``); a NULL or NaN side passes."""
    ca, cb = F.col(a), F.col(b)
    comparable = ca.isNotNull() & cb.isNotNull() & ~F.isnan(ca) & ~F.isnan(cb)
    broken = (ca < cb) if or_equal else (ca <= cb)
    return RowRule(name or f"{a}_ge_{b}", comparable & broken)


def unique(columns: Sequence[str], name: str | None = None) -> UniqueRule:
    return UniqueRule(name or "_".join(columns) + "_unique", tuple(columns))


# ---------------------------------------------------------------- evaluation


def _ordered_union(*groups: Sequence[str]) -> list[str]:
    out: list[str] = []
    for group in groups:
        for c in group:
            if c not in out:
                out.append(c)
    return out


def rule_counts(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()) -> DataFrame:
    """One row per group with ``element_count`` and one unexpected count column per rule.

    Column ``_u{i}`` holds the count for ``rules[i]``.  Tests that are queries see whole tables, so
    they can't be counted by group.
    """
    group_by = list(group_by)
    queries = [(i, r) for i, r in enumerate(rules) if isinstance(r, FailingRows)]
    if queries:
        if group_by:
            raise ValueError(f"{queries[0][1].name} has no counts by group")
        one = F.lit(1).alias("_one")
        # Each side is a single row; a constant key keeps it an equi-join.
        result = _table_counts(df, rules, []).select("*", one)
        for i, r in queries:
            result = result.join(r.rows.agg(F.count(F.lit(1)).alias(f"_u{i}")).select("*", one), on="_one")
        return result.drop("_one")
    return _table_counts(df, rules, group_by)


def _table_counts(df: DataFrame, rules: Sequence[Rule], group_by: list[str]) -> DataFrame:
    row_rules = [(i, r) for i, r in enumerate(rules) if isinstance(r, RowRule)]
    keyed_rules = [(i, r) for i, r in enumerate(rules) if isinstance(r, UniqueRule | InSetRule)]
    row_aggs = [F.count_if(r.unexpected).alias(f"_u{i}") for i, r in row_rules]

    if not keyed_rules:
        base = df.groupBy(*group_by) if group_by else df.groupBy()
        return base.agg(F.count(F.lit(1)).alias("element_count"), *row_aggs)

    unique_rules = [(i, r) for i, r in keyed_rules if isinstance(r, UniqueRule)]
    set_rules = [(i, r) for i, r in keyed_rules if isinstance(r, InSetRule)]
    grain = _ordered_union(
        group_by, *[r.columns for _, r in unique_rules], *[[r.column] for _, r in set_rules]
    )
    # One keyed pre-aggregation carries every row rule, so the input is read once.
    stage = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("_n"), *row_aggs)
    for i, r in set_rules:
        known = r.members.select(F.col(r.members.columns[0]).alias(r.column)).distinct()
        known = known.withColumn(f"_known{i}", F.lit(True))
        stage = stage.join(known, on=r.column, how="left")

    final_aggs = [F.sum("_n").alias("element_count")]
    final_aggs += [F.sum(f"_u{i}").alias(f"_u{i}") for i, _ in row_rules]
    for i, r in set_rules:
        bad = F.col(r.column).isNotNull() & F.col(f"_known{i}").isNull()
        final_aggs.append(F.sum(F.when(bad, F.col("_n")).otherwise(0)).alias(f"_u{i}"))

    simple_unique = [(i, r) for i, r in unique_rules if set(grain) == set(group_by) | set(r.columns)]
    for i, _ in simple_unique:
        final_aggs.append(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias(f"_u{i}"))
    base = stage.groupBy(*group_by) if group_by else stage.groupBy()
    result = base.agg(*final_aggs)

    # A uniqueness rule over fewer columns than the shared grain is re-grouped on its own keys.
    for i, r in unique_rules:
        if (i, r) in simple_unique:
            continue
        keys = _ordered_union(group_by, r.columns)
        per_key = stage.groupBy(*keys).agg(F.sum("_n").alias("_k"))
        per_group = per_key.groupBy(*group_by) if group_by else per_key.groupBy()
        counted = per_group.agg(F.sum(F.when(F.col("_k") > 1, F.col("_k")).otherwise(0)).alias(f"_u{i}"))
        if group_by:
            result = result.join(counted, on=group_by, how="left")
        else:
            # Both sides are single-row aggregates; a constant key keeps it an equi-join.
            one = F.lit(1).alias("_one")
            result = result.select("*", one).join(counted.select("*", one), on="_one").drop("_one")
    return result


def run_suite(
    df: DataFrame,
    rules: Sequence[Rule],
    suite: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Report of a rule suite: ``[suite,] *group_by, rule, element_count, unexpected_count, success``.

    An empty input without grouping reports zero counts and passes every rule.
    """
    counts = rule_counts(df, rules, group_by)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.coalesce(F.col(f"_u{i}").cast("bigint"), F.lit(0).cast("bigint")).alias("unexpected_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    reshaped = counts.select(
        *group_by,
        F.coalesce(F.col("element_count").cast("bigint"), F.lit(0).cast("bigint")).alias("element_count"),
        F.inline(entries),
    )
    prefix = [F.lit(suite).alias("suite")] if suite is not None else []
    return reshaped.select(
        *prefix,
        *group_by,
        "rule",
        "element_count",
        "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def failing_rows(tests: Sequence[FailingRows]) -> DataFrame:
    """The failures themselves, each with the name of its ``test``; the tests' queries share their columns."""
    return reduce(DataFrame.unionByName, [test.rows.select(F.lit(test.name).alias("test"), "*") for test in tests])


def enforce(report: DataFrame, suite: str = "") -> list:
    """Collect a (small) report and raise :class:`QualityGateError` if any rule failed."""
    rows = report.collect()
    if any(not r["success"] for r in rows):
        raise QualityGateError(suite, rows)
    return rows


def column_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Single-suite report keyed by the checked column: ``column, element_count, unexpected_count, success``."""
    return run_suite(df, rules).withColumnRenamed("rule", "column")


# ---------------------------------------------------------------- the project's suites

LANDING_SUITE = "landing_weather"
SILVER_SUITE = "silver_weather"


def landing_rules(known_locations: DataFrame, load_col: str = "load_id") -> list[Rule]:
    """The seven rules every landed row must meet before bronze is replaced."""
    return [
        not_null("date", "date_not_null"),
        not_null("location", "location_not_null"),
        not_null(load_col, "load_id_not_null"),
        in_table("location", known_locations, "location_in_set"),
        between(TEMPERATURE_MAX, MIN_PLAUSIBLE_TEMP_C, MAX_PLAUSIBLE_TEMP_C, "temperature_2m_max_between"),
        between(TEMPERATURE_MIN, MIN_PLAUSIBLE_TEMP_C, MAX_PLAUSIBLE_TEMP_C, "temperature_2m_min_between"),
        between(PRECIPITATION, 0.0, None, "precipitation_sum_min"),
    ]


def silver_rules() -> list[Rule]:
    """The six rules the deduplicated silver rows must meet before they are merged."""
    return [
        not_null("date", "date_not_null"),
        not_null("location", "location_not_null"),
        unique(("date", "location"), "date_location_unique"),
        column_pair_ge(TEMPERATURE_MAX, TEMPERATURE_MIN, True, "temperature_max_ge_min"),
        between(TEMPERATURE_MAX, MIN_PLAUSIBLE_TEMP_C, MAX_PLAUSIBLE_TEMP_C, "temperature_2m_max_between"),
        between(TEMPERATURE_MIN, MIN_PLAUSIBLE_TEMP_C, MAX_PLAUSIBLE_TEMP_C, "temperature_2m_min_between"),
    ]


def landing_report(landed: DataFrame, known_locations: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    suite = None if group_by else LANDING_SUITE
    return run_suite(landed, landing_rules(known_locations), suite, group_by)


def silver_report(rows: DataFrame) -> DataFrame:
    return run_suite(rows, silver_rules(), SILVER_SUITE)


# ---------------------------------------------------------------- row-level rule breaking


def row_rule_reasons(known_flag: str = "_known_location") -> list[tuple[str, Column]]:
    """Every landing and silver row rule as (name, broken-predicate), for quarantining.

    ``known_flag`` is a boolean column, true when the location is a known entity.
    """
    date, location = F.col("date"), F.col("location")
    tmax, tmin, prcp = F.col(TEMPERATURE_MAX), F.col(TEMPERATURE_MIN), F.col(PRECIPITATION)
    lo, hi = F.lit(MIN_PLAUSIBLE_TEMP_C), F.lit(MAX_PLAUSIBLE_TEMP_C)
    return [
        ("date_not_null", date.isNull()),
        ("date_valid", date.isNotNull() & iso_day(date).isNull()),
        ("location_not_null", location.isNull()),
        ("location_in_set", location.isNotNull() & ~F.coalesce(F.col(known_flag), F.lit(False))),
        ("load_id_not_null", F.col("load_id").isNull()),
        ("temperature_2m_max_between", F.isnan(tmax) | (tmax < lo) | (tmax > hi)),
        ("temperature_2m_min_between", F.isnan(tmin) | (tmin < lo) | (tmin > hi)),
        ("precipitation_sum_min", F.isnan(prcp) | (prcp < F.lit(0.0))),
        (
            "temperature_max_ge_min",
            tmax.isNotNull() & tmin.isNotNull() & ~F.isnan(tmax) & ~F.isnan(tmin) & (tmax < tmin),
        ),
    ]


def with_reasons(rows: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of every rule the row breaks (empty when none).

    Membership is resolved with an equi-join on ``location`` against the
    distinct known names; adaptive execution broadcasts that side only when
    its measured size is small, and splits a skewed location otherwise.
    """
    known = (
        known_locations.select(F.col(known_locations.columns[0]).alias("location"))
        .distinct()
        .withColumn("_known_location", F.lit(True))
    )
    flagged = rows.join(known, on="location", how="left")
    reasons = F.array_compact(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in row_rule_reasons()])
    )
    return flagged.withColumn("reasons", F.array_sort(reasons)).drop("_known_location")


# ---------------------------------------------------------------- post-write model tests


def model_tests(silver: DataFrame, gold: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Tests of stored SQL-path tables, each counting failing rows: ``test, failures, success``.

    The silver tests share one keyed pre-aggregation of silver.  Tests report;
    they never block a write that already happened.
    """
    stage = silver.groupBy("date", "location").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(TEMPERATURE_MAX).isNull()).alias("_tmax"),
        F.count_if(F.col(TEMPERATURE_MIN).isNull()).alias("_tmin"),
    )
    silver_counts = stage.agg(
        F.sum(F.when(F.col("date").isNull(), F.col("_n")).otherwise(0)).alias("silver_date_not_null"),
        F.sum(F.when(F.col("location").isNull(), F.col("_n")).otherwise(0)).alias("silver_location_not_null"),
        F.sum("_tmax").alias("silver_temperature_2m_max_not_null"),
        F.sum("_tmin").alias("silver_temperature_2m_min_not_null"),
        F.count_if(F.col("_n") > 1).alias("silver_unique_date_location"),
    )
    known = known_locations.select(F.col(known_locations.columns[0]).alias("location")).distinct()
    unknown = (
        stage.filter(F.col("location").isNotNull())
        .select("location")
        .distinct()
        .join(known, on="location", how="left_anti")
        .agg(F.count(F.lit(1)).alias("silver_location_accepted_values"))
    )
    gold_counts = gold.agg(
        F.count_if(F.col("year_month").isNull()).alias("gold_year_month_not_null"),
        F.count_if(F.col("location").isNull()).alias("gold_location_not_null"),
        F.count_if(F.col("days_observed").isNull()).alias("gold_days_observed_not_null"),
    )

    def _rows(df: DataFrame, names: list[str]) -> DataFrame:
        entries = F.array(
            *[F.struct(F.lit(n).alias("test"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failures")) for n in names]
        )
        return df.select(F.inline(entries))

    out = (
        _rows(silver_counts, ["silver_date_not_null", "silver_location_not_null",
                              "silver_temperature_2m_max_not_null", "silver_temperature_2m_min_not_null"])
        .unionByName(_rows(unknown, ["silver_location_accepted_values"]))
        .unionByName(_rows(silver_counts, ["silver_unique_date_location"]))
        .unionByName(_rows(gold_counts, ["gold_year_month_not_null", "gold_location_not_null",
                                         "gold_days_observed_not_null"]))
    )
    return out.withColumn("success", F.col("failures") == 0)


def collect_report(report: DataFrame) -> list:
    """Collect a (small) report without raising, for jobs that decide themselves what a failure stops."""
    return report.collect()


# ---------------------------------------------------------------- quarantine


def split_by_rules(rows: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Every input row with ``reasons`` and ``accepted`` (no rule broken)."""
    flagged = with_reasons(rows, known_locations)
    return flagged.withColumn("accepted", F.size("reasons") == 0)


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """One row per distinct (row_id, source_file) of rejected rows: load id, reasons, copies.

    Copies of a row are identical, so the per-group maxima are simply their shared values.
    """
    return rejected.groupBy("row_id", "source_file").agg(
        F.max("load_id").alias("load_id"),
        F.max("reasons").alias("reasons"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )
