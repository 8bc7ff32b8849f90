"""Structural cleaning of landed rows: key filter, date cast and typed projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS, iso_day

KEYS = ("date", "location")


def drop_null_keys(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keep rows whose key columns are all non-NULL; nothing else changes.

    Runs before any cast, so empty strings, blanks and malformed dates stay
    and are judged later by the quality rules.
    """
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).isNotNull()
    return df.filter(condition)


def clean_keys(df: DataFrame, date_col: str = "date", entity_col: str = "location") -> DataFrame:
    """Drop rows missing a key, then turn the date text into a DATE (NULL when invalid).

    Entity names are compared exactly later on: no case or space folding.
    """
    return drop_null_keys(df, (date_col, entity_col)).withColumn(date_col, iso_day(date_col))


def typed_projection(
    landed: DataFrame,
    run_time: Column | None = None,
    version_col: str = "load_id",
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Silver-shaped rows: typed date, metrics, ``ingestion_load_id`` and ``updated_at``.

    Row ids and provenance columns are dropped.  ``run_time`` defaults to the
    query's ``current_timestamp()``, identical in every row of one run.
    """
    stamp = run_time if run_time is not None else F.current_timestamp()
    return clean_keys(landed).select(
        "date",
        "location",
        *metrics,
        F.col(version_col).alias("ingestion_load_id"),
        stamp.alias("updated_at"),
    )
