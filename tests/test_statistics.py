"""Approximate statistics and learned checks meet their stated bounds, and numbering is gap-free."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stratus.operators import dedupe, ordering
from stratus.plans import queries
from stratus.sources.tables import landing_rows


def test_quantiles_within_rank_error(spark, sf001):
    approx = {(r.year_month, r.location): r for r in queries.approx_monthly_quantiles(spark, sf001).collect()}
    daily = dedupe.dedupe_latest(landing_rows(spark, sf001)).filter("date IS NOT NULL AND temperature_2m_max IS NOT NULL AND NOT isnan(temperature_2m_max)")
    groups = daily.groupBy(F.date_format("date", "yyyy-MM").alias("ym"), "location").agg(F.sort_array(F.collect_list("temperature_2m_max")).alias("v"))
    for g in groups.collect():
        got = approx[(g.ym, g.location)]
        n = len(g.v)
        assert got.n == n
        for q, value in ((0.5, got.p50_temp_max), (0.9, got.p90_temp_max)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_estimate_within_five_percent(spark, sf001):
    exact = {r.load_id: r.n for r in landing_rows(spark, sf001).filter("load_id IS NOT NULL").groupBy("load_id").agg(F.count_distinct("row_id").alias("n")).collect()}
    for r in queries.approx_distinct_rows_per_load(spark, sf001).collect():
        assert abs(r.approx_distinct_row_ids - exact[r.load_id]) <= 0.05 * exact[r.load_id]


def test_sampled_null_fractions_within_bound(spark, sf001):
    landed = landing_rows(spark, sf001)
    total = landed.count()
    truth = {c: landed.filter(F.col(c).isNull()).count() / total for c in landed.columns}
    for r in queries.sampled_landing_profile(spark, sf001).collect():
        p, m = truth[r.column], r.sample_rows
        assert m >= 1 and abs(r.null_fraction - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_ordered_sequence_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = ordering.ordered_sequence(df, [F.col("k").asc()], partitions=7).collect()
    assert sorted(r.seq for r in out) == list(range(1, 5001))
    assert all(r.seq == r.k + 1 for r in out)
