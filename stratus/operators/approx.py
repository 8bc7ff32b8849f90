"""Approximate aggregates with stated error bounds, all mergeable partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import TEMPERATURE_MAX, month_key

# Greenwald-Khanna accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Size of the distinct-count sketch as a power of two: a standard error of about 0.7%.
SKETCH_BITS = 14


def monthly_quantiles(daily: DataFrame, column: str = TEMPERATURE_MAX, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (year_month, location): exact count ``n`` and approximate p50 / p90 of ``column``.

    NULL dates, NULL and NaN values are left out; groups with no value are absent.
    Each returned quantile is a value of the group within rank error n / accuracy.
    """
    values = daily.filter(
        F.col("date").isNotNull() & F.col(column).isNotNull() & ~F.isnan(F.col(column))
    ).select(month_key("date").alias("year_month"), "location", F.col(column).alias("_v"))
    quantiles = F.percentile_approx("_v", [0.5, 0.9], accuracy)
    grouped = values.groupBy("year_month", "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), quantiles.alias("_q")
    )
    return grouped.select(
        "year_month",
        "location",
        "n",
        F.col("_q")[0].alias(f"p50_{_short(column)}"),
        F.col("_q")[1].alias(f"p90_{_short(column)}"),
    )


def _short(column: str) -> str:
    return "temp_max" if column == TEMPERATURE_MAX else column


def distinct_per_group(df: DataFrame, group: str, column: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Per non-NULL ``group``: exact ``rows`` and an estimate of distinct ``column`` values, NULL not counted."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(bits)))
    return df.filter(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), sketch.cast("bigint").alias(f"approx_distinct_{column}s")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, and never return nothing.

    When no row is drawn, the row with the smallest draw is kept; if any row
    is drawn that row is already among them, so the rule only fills the empty case.
    """
    drawn = df.withColumn("_u", F.rand(seed))
    picked = drawn.filter(F.col("_u") < fraction)
    fallback = drawn.orderBy("_u").limit(1).filter(F.col("_u") >= fraction)
    return picked.unionByName(fallback).drop("_u")


def sampled_null_fractions(df: DataFrame, fraction: float = 0.01, seed: int = 17, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows sampled ``m`` and the NULL fraction among them.

    With true NULL fraction p the estimate is within 4·sqrt(p(1-p)/m) + 1/m
    with overwhelming probability.
    """
    cols = list(columns or df.columns)
    sample = bernoulli_sample(df.select(*cols), fraction, seed)
    agg = sample.agg(
        F.count(F.lit(1)).alias("_m"), *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)]
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_z{i}").alias("_z")) for i, c in enumerate(cols)])
    return agg.select(F.col("_m").cast("bigint").alias("sample_rows"), F.inline(entries)).select(
        "column", "sample_rows", (F.col("_z") / F.col("sample_rows")).alias("null_fraction")
    )
