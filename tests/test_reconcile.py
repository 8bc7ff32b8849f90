"""Comparing two tables by partition digests finds the same rows as comparing all of them."""

from __future__ import annotations

from collections import Counter

import compare
import pytest
from pyspark.sql import functions as F

from stratus.operators import reconcile
from stratus.plans import queries, reference_sql

COLUMNS = ("day", "place", "value")
SCHEMA = "day string, place string, value double, seen int"


def month():
    return F.substring("day", 1, 7)


def both_ways(left, right, buckets):
    found = reconcile.partitioned_difference(left, right, COLUMNS, month(), buckets=buckets)
    whole = reconcile.multiset_difference(left, right, COLUMNS)
    return Counter(map(str, found.collect())), Counter(map(str, whole.collect()))


@pytest.mark.parametrize("buckets", [1, 8])
def test_digests_find_every_difference(spark, buckets):
    same = [(f"2024-0{m}-{d:02}", f"p{d % 3}", float(d), 0) for m in (1, 2, 3) for d in range(1, 20)]
    odd = [(None, "a", 1.0, 0), ("2024-01-05", None, None, 0), ("2024-01-05", "x", float("nan"), 0), ("2024-02-01", "z", -0.0, 0)]
    left = spark.createDataFrame(same + odd + [("2024-03-01", "twice", 1.0, 0)] * 3, SCHEMA)
    right = spark.createDataFrame(same[::-1] + odd[1:3] + [(None, "b", 1.0, 1), ("2024-02-01", "z", 0.0, 1), ("2024-03-01", "twice", 1.0, 1)], SCHEMA)
    found, whole = both_ways(left, right, buckets)
    assert found == whole and len(found) == 3
    assert both_ways(left, left.withColumn("seen", F.lit(9)), buckets) == (Counter(), Counter())
    assert both_ways(left, left.limit(0), buckets)[0] == both_ways(left, left.limit(0), buckets)[1]


def test_null_in_another_column_changes_the_digest(spark):
    left, right = (spark.createDataFrame([row], "day string, place string, value double") for row in [("a", None, 1.0), (None, "a", 1.0)])
    same_part = F.lit("all")
    assert reconcile.partitioned_difference(left, right, COLUMNS, same_part).count() == 2


def test_only_differing_months_are_compared_by_row(spark):
    rows = [(f"2024-{m:02}-01", "p", float(m), 0) for m in range(1, 13)]
    left, right = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[:-1] + [("2024-12-01", "p", 0.0, 0)], SCHEMA)
    parts = [{tuple(r) for r in reconcile.partition_digests(table, COLUMNS, month(), 1).collect()} for table in (left, right)]
    assert {row[0] for row in parts[0] ^ parts[1]} == {"2024-12"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_paths_by_digest(spark, scale):
    root = compare.data_dir(scale)
    result = queries.partition_digest_reconcile(spark, root)
    assert compare.diff(result, reference_sql("reconcile_tables"), root) == (Counter(), Counter())
