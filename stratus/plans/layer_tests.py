"""Test landing, silver and the load log against each other, for instance after an interrupted refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators import dedupe, quality
from stratus.session import new_workspace


def layer_tests(landed: DataFrame, silver: DataFrame, loads: DataFrame, entities: DataFrame) -> list[quality.FailingRows]:
    """Tests whose rows are (date, location, ingestion_load_id) that one layer has and another contradicts.

    The newest landed rows are stored once for all tests.  Rows without a valid day or of unknown
    locations never reach silver, so they are left out.  A missing load id is never the greater one.
    """
    spark, folder = landed.sparkSession, new_workspace(landed.sparkSession, "latest")
    known = entities.select("location").distinct()
    columns = ["date", "location", "ingestion_load_id"]
    latest = dedupe.dedupe_latest(landed).where("date IS NOT NULL").join(known, "location", "left_semi").select(columns)
    latest.write.parquet(folder)
    latest, stored = spark.read.parquet(folder), silver.select(columns)
    key = ["date", "location"]
    newer = latest.withColumnRenamed("ingestion_load_id", "_landed")
    ids = loads.select(F.col("load_id").alias("ingestion_load_id")).distinct()
    return [
        quality.FailingRows("landed_not_in_silver", latest.join(stored, key, "left_anti")),
        quality.FailingRows("silver_outdated", stored.join(newer, key).where("_landed > ingestion_load_id").select(columns)),
        quality.FailingRows("silver_not_landed", stored.join(latest, key, "left_anti")),
        quality.FailingRows("silver_load_unknown", stored.join(ids, "ingestion_load_id", "left_anti").select(columns)),
        quality.FailingRows("silver_location_unknown", stored.join(known, "location", "left_anti").select(columns)),
    ]


def layer_report(silver: DataFrame, tests: list[quality.FailingRows]) -> DataFrame:
    """One suite of the silver rules and the layer tests: a report row for each, passed ones too.  It blocks nothing."""
    return quality.run_suite(silver, [*quality.silver_rules(), *tests], "layers")
