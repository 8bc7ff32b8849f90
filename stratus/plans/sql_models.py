"""The SQL path: the same silver and gold written as SQL models.

Three models run in a fixed order: a staging view (never stored), an
incremental silver model merged on its unique key, and a gold table rebuilt
from the merged silver.  No gate runs before writing; the model tests run
on the stored results afterwards and report without blocking.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from stratus.operators import dedupe, merge, quality
from stratus.plans.layout import Layout
from stratus.sources import store

# Staging model: drop rows missing a key, then cast the date text (invalid days become NULL).
STAGING_MODEL_SQL = """
SELECT
    CASE WHEN trim(date) RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
         THEN try_to_date(trim(date), 'yyyy-MM-dd') END AS date,
    location,
    temperature_2m_max,
    temperature_2m_min,
    precipitation_sum,
    load_id,
    landed_at,
    source_file,
    row_id
FROM {bronze}
WHERE date IS NOT NULL AND location IS NOT NULL
"""

# Silver model: the newest landed copy of each day and location, by the same order
# as the DataFrame path.  Days that are no valid date share the key NULL.
SILVER_MODEL_SQL = """
SELECT date, location, newest.*, current_timestamp() AS updated_at
FROM (
    SELECT date, location, max_by(
        struct(temperature_2m_max, temperature_2m_min, precipitation_sum, load_id AS ingestion_load_id), struct({order})
    ) AS newest
    FROM {staging}
    GROUP BY date, location
)
"""

# Gold model: monthly measures; averages and totals exact on decimals, or
# on doubles where a value (NaN, infinite, beyond 29 digits) is no decimal.
GOLD_MODEL_SQL = """
SELECT
    date_format(date, 'yyyy-MM') AS year_month,
    location,
    CASE WHEN bool_or(temperature_2m_max IS NOT NULL AND try_cast(temperature_2m_max AS DECIMAL(38, 9)) IS NULL) THEN round(avg(temperature_2m_max), 2)
         ELSE CAST(round(avg(try_cast(temperature_2m_max AS DECIMAL(38, 9))), 2) AS DOUBLE) END AS avg_temp_max_c,
    CASE WHEN bool_or(temperature_2m_min IS NOT NULL AND try_cast(temperature_2m_min AS DECIMAL(38, 9)) IS NULL) THEN round(avg(temperature_2m_min), 2)
         ELSE CAST(round(avg(try_cast(temperature_2m_min AS DECIMAL(38, 9))), 2) AS DOUBLE) END AS avg_temp_min_c,
    round(max(temperature_2m_max), 2) AS max_temp_max_c,
    round(min(temperature_2m_min), 2) AS min_temp_min_c,
    CASE WHEN bool_or(precipitation_sum IS NOT NULL AND try_cast(precipitation_sum AS DECIMAL(38, 9)) IS NULL) THEN round(sum(precipitation_sum), 2)
         ELSE CAST(round(sum(try_cast(precipitation_sum AS DECIMAL(38, 9))), 2) AS DOUBLE) END AS total_precipitation_mm,
    CASE WHEN bool_or(precipitation_sum IS NOT NULL AND try_cast(precipitation_sum AS DECIMAL(38, 9)) IS NULL) THEN round(avg(precipitation_sum), 2)
         ELSE CAST(round(avg(try_cast(precipitation_sum AS DECIMAL(38, 9))), 2) AS DOUBLE) END AS avg_precipitation_mm,
    CAST(count_if(precipitation_sum > 0) AS BIGINT) AS days_with_precipitation,
    CAST(count(*) AS BIGINT) AS days_observed
FROM {silver}
GROUP BY date_format(date, 'yyyy-MM'), location
"""

SILVER_COLUMNS = (
    "date",
    "location",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "ingestion_load_id",
    "updated_at",
)


def _view(df: DataFrame, stem: str) -> str:
    name = f"{stem}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


def staging_view(bronze: DataFrame) -> str:
    """Register the staging model as a temporary view over ``bronze``; returns its name."""
    spark = bronze.sparkSession
    source = _view(dedupe.with_arrival_columns(bronze), "bronze")
    return _view(spark.sql(STAGING_MODEL_SQL.format(bronze=source)), "stg_weather_bronze")


def silver_model(spark: SparkSession, staging: str) -> DataFrame:
    return spark.sql(SILVER_MODEL_SQL.format(staging=staging, order=", ".join(dedupe.LATEST_LOAD_ORDER)))


def gold_model(silver: DataFrame) -> DataFrame:
    return silver.sparkSession.sql(GOLD_MODEL_SQL.format(silver=_view(silver, "silver")))


def run_models(bronze: DataFrame, known_locations: DataFrame, layout: Layout) -> DataFrame:
    """Run staging, silver (incremental merge) and gold (replace), then the model tests.

    Returns the test report: ``test, failures, success``.
    """
    spark = bronze.sparkSession
    staging = staging_view(bronze)
    merge.materialize_incremental(
        silver_model(spark, staging), layout.sql_silver
    )
    stored_silver = store.read(spark, layout.sql_silver, SILVER_COLUMNS)
    store.replace(gold_model(stored_silver), layout.sql_gold)
    stored_gold = store.read(spark, layout.sql_gold)
    report = quality.model_tests(stored_silver, stored_gold, known_locations)
    return spark.createDataFrame(report.collect(), report.schema)


def incremental_rows(landed: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The silver model's rows of valid days, optionally with a fixed run time."""
    spark = landed.sparkSession
    rows = silver_model(spark, staging_view(landed)).where("date IS NOT NULL")
    return rows if run_time is None else rows.withColumn("updated_at", run_time)
