"""Retention boundaries, compaction planning, file profiles and snapshot lineage."""

from __future__ import annotations

import datetime as dt

from stratus.operators import upkeep

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def versions(spark, ages):
    rows = [("t", i, AS_OF - dt.timedelta(days=a)) for i, a in enumerate(ages)]
    return spark.createDataFrame(rows, "table_name string, snapshot_id long, committed_at timestamp")


def expired_ages(spark, ages):
    out = upkeep.expired_versions(versions(spark, ages), AS_OF, "committed_at", "snapshot_id", ("table_name",))
    return sorted(ages[r.snapshot_id] for r in out.collect())


def test_retention_keeps_newest_five_and_recent(spark):
    assert expired_ages(spark, [1, 2, 3, 8, 9, 10, 11]) == [10, 11]
    assert expired_ages(spark, [1, 2, 3, 4, 5, 6, 7, 8]) == [8]
    assert expired_ages(spark, [30, 40]) == []


def test_retention_without_partitions_uses_one_threshold(spark):
    df = versions(spark, [1, 2, 3, 8, 9, 10, 11])
    out = upkeep.expired_versions(df, AS_OF, "committed_at", "snapshot_id")
    assert sorted(r.snapshot_id for r in out.collect()) == [5, 6]


def files(spark, rows):
    return spark.createDataFrame(rows, "table_name string, partition_value string, file_size_in_bytes long, record_count long")


def test_compaction_plan(spark):
    mb = 1024 * 1024
    rows = [("s", "a", 10 * mb, 1)] * 6 + [("s", "a", 500 * mb, 10)] + [("s", None, mb, 1)] * 4
    plan = {r.partition_value: r for r in upkeep.compaction_plan(files(spark, rows)).collect()}
    assert plan["a"].rewrite and plan["a"].files_before == 7 and plan["a"].files_after == 2 and plan["a"].records == 16
    assert not plan[None].rewrite and plan[None].files_after == 4


def test_file_profile_lower_median_and_null_partition(spark):
    rows = [("s", "a", 1, 1), ("s", "b", 4, 1), ("s", None, 3, 1), ("s", None, 2, 1)]
    out = upkeep.file_profile(files(spark, rows)).collect()[0]
    assert out.files == 4 and out.partitions == 3 and out.median_file_bytes == 2


def test_lineage_marks_ancestors_and_dead_branches(spark):
    def t(h):
        return AS_OF + dt.timedelta(hours=h)

    rows = [
        ("t", 1, None, t(0)),
        ("t", 2, 1, t(1)),
        ("t", 3, 2, t(2)),  # rolled back: dead branch
        ("t", 4, 2, t(3)),
        ("t", 5, 4, t(4)),  # current
        ("u", 9, 77, t(0)),  # parent outside the table ends the chain
    ]
    df = spark.createDataFrame(rows, "table_name string, snapshot_id long, parent_id long, committed_at timestamp")
    out = {r.snapshot_id: (r.on_lineage, r.depth) for r in upkeep.lineage(df).collect()}
    assert out == {1: (True, 3), 2: (True, 2), 3: (False, None), 4: (True, 1), 5: (True, 0), 9: (True, 0)}


def test_lineage_handles_long_chains(spark):
    n = 300
    rows = [("t", i, i - 1 if i else None, AS_OF + dt.timedelta(minutes=i)) for i in range(n)]
    df = spark.createDataFrame(rows, "table_name string, snapshot_id long, parent_id long, committed_at timestamp")
    out = {r.snapshot_id: r.depth for r in upkeep.lineage(df).collect()}
    assert all(out[i] == n - 1 - i for i in range(n))


def test_maintenance_compacts_layers_and_keeps_rows(spark, tmp_path, sf001):
    from stratus.plans import maintenance
    from stratus.plans.layout import Layout
    from stratus.sources import store

    layout = Layout(str(tmp_path / "lake"))
    silver = spark.read.parquet(f"{sf001}/daily_weather.parquet").withColumn(store.PARTITION_COL, store.month_partition())
    silver.repartition(8).write.partitionBy(store.PARTITION_COL).parquet(layout.silver)
    silver.drop(store.PARTITION_COL).repartition(9).write.parquet(layout.gold)
    report = {r.table: r for r in maintenance.maintain(spark, layout).collect()}
    assert report["silver"].rewritten and report["silver"].files_after < report["silver"].files_before
    assert report["gold"].rewritten and report["gold"].files_after == 1
    assert all(r.records == r.records_after for r in report.values())


def test_stored_rows_are_put_into_fewer_files_without_a_shuffle(spark, tmp_path):
    from stratus.sources import store

    path = str(tmp_path / "flat")
    spark.range(100).repartition(9).write.parquet(path)
    stored = spark.read.parquet(path)
    for files in (1, 40):
        placed = store._in_files(stored, files)
        assert placed.rdd.getNumPartitions() == files and placed.count() == 100
        assert ("Exchange" in placed._jdf.queryExecution().executedPlan().toString()) == (files == 40)
    assert upkeep.compact_unpartitioned(spark, path)["files_after"] == 1 and spark.read.parquet(path).count() == 100
