"""Take loads back: each day falls to its next best load, or disappears."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS
from stratus.operators.clean import clean_keys
from stratus.operators.dedupe import LATEST_LOAD_ORDER, with_arrival_columns


def withdrawn_days(landed: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """One row per (date, location) whose newest landed copy came from a withdrawn load.

    ``withdrawn`` has the ``load_id`` of each such load.  ``status`` is ``restored`` with the newest
    copy of the other loads, or ``removed`` when there is none.  Rows without a load id are never withdrawn.
    Both copies come from one aggregate, so the rows are shuffled once, and a day landed very
    often sends one pair per input partition.
    """
    bad = withdrawn.select("load_id").distinct().withColumn("_withdrawn", F.lit(True))
    rows = clean_keys(with_arrival_columns(landed)).where("date IS NOT NULL").join(bad, "load_id", "left")
    # Structs compare field by field with NULL lowest, which is the order of the latest load.
    copy = F.struct(*LATEST_LOAD_ORDER, *METRICS, "_withdrawn")
    newest = rows.groupBy("date", "location").agg(
        F.max(copy).alias("before"), F.max(F.when(F.col("_withdrawn").isNull(), copy)).alias("after")
    )
    return newest.where("before._withdrawn").select(
        "date",
        "location",
        F.col("before.load_id").alias("withdrawn_load_id"),
        F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("status"),
        F.col("after.load_id").alias("ingestion_load_id"),
        *[F.col(f"after.{metric}").alias(metric) for metric in METRICS],
    )
