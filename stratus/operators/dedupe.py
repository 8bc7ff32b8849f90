"""Latest-version deduplication: one whole row per key.

Top-1 per group is written as ``row_number() == 1`` over a key window.
Catalyst turns that into a ``WindowGroupLimit`` that keeps one row per key
inside each map partition *before* the shuffle, so even a key holding a large
share of all rows sends at most one row per input partition across the
network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS
from stratus.operators.clean import clean_keys

# Order that picks the newest landed copy of a day: greatest load id compared
# as text (NULL lowest), then latest arrival, then greatest file and row id so
# that the choice never depends on partitioning.
LATEST_LOAD_ORDER = ("load_id", "landed_at", "source_file", "row_id")


def latest_load_order() -> tuple[Column, ...]:
    return tuple(F.col(name).desc_nulls_last() for name in LATEST_LOAD_ORDER)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; all columns are kept."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def with_arrival_columns(rows: DataFrame) -> DataFrame:
    """Make sure ``landed_at`` and ``source_file`` exist for the latest-row order.

    Rows scanned into bronze carry their provenance as ``_bronze_ingested_at``
    and ``_bronze_source_file``; those stand in when the landed columns are
    absent (NULL when neither is there, which ranks lowest).
    """
    present = set(rows.columns)
    for name, stand_in, kind in (
        ("landed_at", "_bronze_ingested_at", "timestamp"),
        ("source_file", "_bronze_source_file", "string"),
    ):
        if name not in present:
            value = F.col(stand_in) if stand_in in present else F.lit(None).cast(kind)
            rows = rows.withColumn(name, value)
    return rows


def latest_landed(landed: DataFrame) -> DataFrame:
    """Cleaned landed rows reduced to the newest copy per (date, location), all columns kept."""
    return latest_per_key(clean_keys(with_arrival_columns(landed)), ("date", "location"), latest_load_order())


def dedupe_latest(landed: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Latest load's whole row per (date, location), NULL metrics included.

    Rows whose date is not a valid day share the key (NULL, location).
    """
    return latest_landed(landed).select(
        "date", "location", *metrics, F.col("load_id").alias("ingestion_load_id")
    )


def merge_source(landed: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Deduplicated rows ready to upsert into silver: valid dates only, stamped with ``updated_at``."""
    stamp = run_time if run_time is not None else F.current_timestamp()
    return (
        dedupe_latest(landed)
        .filter(F.col("date").isNotNull())
        .withColumn("updated_at", stamp)
    )
