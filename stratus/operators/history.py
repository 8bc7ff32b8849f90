"""Which values of a day were in force when: the daily table as of any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS, same_value
from stratus.operators.clean import clean_keys
from stratus.operators.dedupe import LATEST_LOAD_ORDER


def value_history(landed: DataFrame) -> DataFrame:
    """One row per longest period in which a day's metrics stayed the same.

    At any moment the row in force is the latest load's among the rows landed so
    far, so a late file of an older load changes nothing.  ``valid_to`` is NULL for
    the values still in force.  NULL equals NULL and NaN equals NaN.  All windows
    share one shuffle on the key.
    """
    rows = clean_keys(landed).filter(F.col("date").isNotNull())
    arrival = Window.partitionBy("date", "location").orderBy("landed_at")
    # Structs compare field by field with NULL lowest, which is the order of the latest load.
    newest = F.max(F.struct(*LATEST_LOAD_ORDER, *METRICS))
    so_far = arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = rows.select("date", "location", "landed_at", newest.over(so_far).alias("now"))
    before = states.withColumn("before", F.lag("now").over(arrival))
    changed = F.col("before").isNull()
    for metric in METRICS:
        changed = changed | ~same_value(f"now.{metric}", f"before.{metric}")
    return before.filter(changed).select(
        "date",
        "location",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(arrival).alias("valid_to"),
        *[F.col(f"now.{metric}").alias(metric) for metric in METRICS],
        F.col("now.load_id").alias("ingestion_load_id"),
    )
