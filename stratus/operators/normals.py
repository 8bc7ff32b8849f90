"""Months compared with what is normal for their location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.summary import EXACT


def _rounded(value: Column) -> Column:
    return F.round(value, 2).cast("double")


def climate_report(monthly: DataFrame) -> DataFrame:
    """Each month of a monthly summary beside the mean of the same calendar month in all years,
    and its precipitation summed over the 12 calendar months that it ends.

    NaN counts as missing.  The 12-month sum is NULL unless all 12 months have a total.
    Values are averaged and summed as decimals.  Both windows use one shuffle by location.
    """
    year, month = F.substring("year_month", 1, 4).cast("int"), F.substring("year_month", 6, 2).cast("int")
    rows = monthly.filter(F.col("year_month").isNotNull()).select(
        "year_month",
        "location",
        F.col("avg_temp_max_c").try_cast(EXACT).alias("warmth"),
        F.col("total_precipitation_mm").try_cast(EXACT).alias("rain"),
        month.alias("month"),
        (year * 12 + month).alias("position"),
    )
    year_back = Window.partitionBy("location").orderBy("position").rangeBetween(-11, Window.currentRow)
    alike = Window.partitionBy("location", "month")
    summed = rows.withColumn("rain_12", F.when(F.count("rain").over(year_back) == 12, F.sum("rain").over(year_back)))
    normal = F.avg("warmth").over(alike)
    return summed.select(
        "year_month",
        "location",
        _rounded(F.col("warmth")).alias("avg_temp_max_c"),
        _rounded(normal).alias("normal_temp_max_c"),
        _rounded(F.col("warmth") - normal).alias("temp_max_departure_c"),
        F.count("warmth").over(alike).alias("years"),
        _rounded(F.col("rain")).alias("total_precipitation_mm"),
        _rounded(F.avg("rain").over(alike)).alias("normal_precipitation_mm"),
        _rounded(F.col("rain_12")).alias("precipitation_12m_mm"),
    )
