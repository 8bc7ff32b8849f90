"""Learned checks and fills for daily temperatures, fitted with aggregates only.

Both models are small per-group statistics (medians, deviations, least-squares
sums) computed with partial aggregation, so fitting is one or two shuffles of
group-sized state and scoring is a join against a table with one row per
(location, metric, month of year) -- its size is bounded by the entity count,
never by the number of observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import (
    MAX_PLAUSIBLE_TEMP_C,
    MIN_PLAUSIBLE_TEMP_C,
    PRECIPITATION,
    TEMPERATURE_MAX,
    TEMPERATURE_MIN,
)

# Exact quantiles for groups below this many values (the rank error is n / accuracy).
EXACT_ACCURACY = 1_000_000
# A value this far (degrees C) from its group's lower median is always flagged.
HARD_DEVIATION_C = 30.0
# Robust z-score above which a value is also flagged.
ROBUST_Z = 10.0
# Floor of the robust scale, so near-constant groups do not flag ordinary noise.
MIN_SCALE_C = 1.0
# Score given to NaN and out-of-range values, above any deviation-based score.
RULE_SCORE = 1.0e9


def _temperatures_long(daily: DataFrame) -> DataFrame:
    """(date, location, metric, value) for the non-NULL daily temperatures."""
    stacked = daily.select(
        "date",
        "location",
        F.inline(
            F.array(
                F.struct(F.lit(TEMPERATURE_MAX).alias("metric"), F.col(TEMPERATURE_MAX).alias("value")),
                F.struct(F.lit(TEMPERATURE_MIN).alias("metric"), F.col(TEMPERATURE_MIN).alias("value")),
            )
        ),
    )
    return stacked.filter(F.col("value").isNotNull()).withColumn("month", F.month("date"))


def seasonal_profile(daily: DataFrame) -> DataFrame:
    """Per (location, metric, month of year): lower median and median absolute deviation
    of the non-NaN values."""
    values = _temperatures_long(daily).filter(~F.isnan("value"))
    keys = ["location", "metric", "month"]
    centre = values.groupBy(*keys).agg(F.percentile_approx("value", 0.5, EXACT_ACCURACY).alias("median"))
    spread = (
        values.join(centre, keys)
        .groupBy(*keys)
        .agg(F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, EXACT_ACCURACY).alias("mad"))
    )
    return centre.join(spread, keys)


def anomaly_flags(daily: DataFrame) -> DataFrame:
    """Daily temperatures that break a range rule or sit far outside their location's season.

    Output: ``date, location, metric, value, score`` for flagged values only;
    NaN and out-of-range values score highest, the rest by robust z-score.
    """
    values = _temperatures_long(daily)
    profile = seasonal_profile(daily)
    scored = values.join(profile, ["location", "metric", "month"], "left")
    deviation = F.abs(F.col("value") - F.col("median"))
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(MIN_SCALE_C))
    broken = F.isnan("value") | (F.col("value") < MIN_PLAUSIBLE_TEMP_C) | (F.col("value") > MAX_PLAUSIBLE_TEMP_C)
    z = deviation / scale
    score = F.when(broken, F.lit(RULE_SCORE)).otherwise(z)
    flagged = broken | (deviation > HARD_DEVIATION_C) | (z > ROBUST_Z)
    return scored.filter(F.coalesce(flagged, F.lit(False))).select(
        "date", "location", "metric", "value", score.cast("double").alias("score")
    )


# ------------------------------------------------------------------ imputation

# Days of its own after which a month's line counts as much as its location's, and a wet-day shift counts half.
PRIOR_DAYS = 8
# Added to a group's squared deviations (degrees C squared), so that few or equal values give a flat line.
RIDGE = 30.0


def clean_pairs(daily: DataFrame) -> DataFrame:
    """Days with both temperatures present, plausible and ordered (max >= min)."""
    tmax, tmin = F.col(TEMPERATURE_MAX), F.col(TEMPERATURE_MIN)
    return daily.filter(_plausible(tmax) & _plausible(tmin) & (tmax >= tmin))


def _plausible(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & c.between(MIN_PLAUSIBLE_TEMP_C, MAX_PLAUSIBLE_TEMP_C)


def _wet(c: Column) -> Column:
    return F.coalesce((c > 0).cast("int"), F.lit(0))


def _fit(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Least-squares line tmin = a + b * tmax per group, from sufficient statistics."""
    x, y = F.col(TEMPERATURE_MAX), F.col(TEMPERATURE_MIN)
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
    )
    var = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    slope = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / (var + RIDGE)
    return stats.select(
        *keys,
        slope.alias(f"{prefix}_b"),
        (F.col("sy") / F.col("n") - slope * F.col("sx") / F.col("n")).alias(f"{prefix}_a"),
        F.col("n").alias(f"{prefix}_n"),
    )


def fit_min_temperature(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit the fill model: per (location, month) lines drawn towards the location's line, and a
    wet-day residual correction per (location, month, wet)."""
    rows = clean_pairs(train).withColumn("month", F.month("date")).withColumn("wet", _wet(F.col(PRECIPITATION)))
    seasonal = _fit(rows, ["location", "month"], "m")
    overall = _fit(rows, ["location"], "l")
    fitted = _predict_line(rows, seasonal, overall)
    residual = fitted.groupBy("location", "month", "wet").agg(
        F.avg(F.col(TEMPERATURE_MIN) - F.col("_line")).alias("wet_shift"), F.count(F.lit(1)).alias("wet_n")
    )
    return seasonal, overall, residual


def _predict_line(rows: DataFrame, seasonal: DataFrame, overall: DataFrame) -> DataFrame:
    joined = rows.join(seasonal, ["location", "month"], "left").join(overall, ["location"], "left")
    of_month = F.col("m_a") + F.col("m_b") * F.col(TEMPERATURE_MAX)
    of_location = F.col("l_a") + F.col("l_b") * F.col(TEMPERATURE_MAX)
    days = F.coalesce("m_n", F.lit(0))
    line = (F.coalesce(of_month, F.lit(0.0)) * days + of_location * PRIOR_DAYS) / (days + PRIOR_DAYS)
    return joined.withColumn("_line", line)


def predict_min_temperature(rows: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """``rows`` (date, location, tmax, precipitation) with ``predicted_temperature_2m_min``."""
    seasonal, overall, residual = model
    prepared = rows.withColumn("month", F.month("date")).withColumn("wet", _wet(F.col(PRECIPITATION)))
    lined = _predict_line(prepared, seasonal, overall).join(residual, ["location", "month", "wet"], "left")
    shift = F.coalesce(F.col("wet_shift") * F.col("wet_n") / (F.col("wet_n") + PRIOR_DAYS), F.lit(0.0))
    predicted = F.least(F.col("_line") + shift, F.col(TEMPERATURE_MAX))
    return lined.withColumn("predicted_temperature_2m_min", predicted.cast("double"))
