"""Refresh silver, gold and stored cursors from newly landed rows only.

Nothing is read twice: a run takes the rows that landed since the last successful one.  A run counts once it
has written its line in the run log, which is its last step.  One that stops earlier has at most
merged rows into silver, where the next run merges them again with the same outcome.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from stratus.functions.columns import METRICS, month_key
from stratus.operators import cursor, merge, summary
from stratus.operators.clean import clean_keys
from stratus.sources import catalog, store
from stratus.streaming import jobs

# A daily row with the version of the landed copy that it came from.
SILVER_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("location", StringType()),
        *[StructField(metric, DoubleType()) for metric in METRICS],
        StructField("ingestion_load_id", StringType()),
        StructField("_landed_at", TimestampType()),
        StructField("_source_file", StringType()),
        StructField("_row_id", StringType()),
    ]
)
GOLD_SCHEMA = StructType(
    [
        StructField(name, StringType() if name in ("year_month", "location") else DoubleType())
        for name in summary.SUMMARY_COLUMNS
        if not name.startswith("days_")
    ]
).add("days_with_precipitation", "long").add("days_observed", "long")


@dataclass(frozen=True)
class Lake:
    """A namespace with silver and gold, and the folder of its cursors and run log."""

    namespace: str
    root: str

    @property
    def silver(self) -> str:
        return f"{self.namespace}.weather_daily"

    @property
    def gold(self) -> str:
        return f"{self.namespace}.monthly_location_climate_summary"

    def create(self, spark: SparkSession) -> bool:
        """Create what is missing; True if any table was."""
        catalog.create_namespace(spark, self.namespace, f"{self.root}/tables")
        made = [catalog.create_table(spark, self.silver, SILVER_SCHEMA), catalog.create_table(spark, self.gold, GOLD_SCHEMA)]
        return any(made)

    def last_run(self, spark: SparkSession) -> dt.datetime | None:
        """Up to when earlier successful runs have read."""
        log = f"{self.root}/runs"
        return spark.read.parquet(log).agg(F.max("read_to")).first()[0] if store.exists(spark, log) else None

    def cursors(self, spark: SparkSession) -> DataFrame:
        """Greatest valid day of each location, over all successful runs."""
        parts = spark.read.parquet(f"{self.root}/cursors").join(spark.read.parquet(f"{self.root}/runs"), "read_to", "left_semi")
        return parts.groupBy("location").agg(F.max("last_value").alias("last_value"), F.sum("rows").alias("rows"))


class Run:
    """One refresh with the rows that landed before ``as_of`` and that no successful run has read."""

    def __init__(self, landed: DataFrame, lake: Lake, as_of: dt.datetime) -> None:
        self.spark, self.lake, self.as_of = landed.sparkSession, lake, as_of
        lake.create(self.spark)
        self.since = since = lake.last_run(self.spark)
        fresh = F.col("landed_at") < F.lit(as_of)
        self.rows = landed.where(fresh if since is None else fresh & (F.col("landed_at") >= F.lit(since)))

    def merge_silver(self) -> None:
        """Merge the newest copy of each day; one of an older load, however late, replaces nothing."""
        latest = jobs.batch_latest(self.rows).where("date IS NOT NULL")
        self.months = merge.upsert_table(latest, self.lake.silver, version_col=jobs.STATE_VERSION, check_unique=False)

    def replace_gold(self) -> None:
        """Replace the summary of the months that silver changed in."""
        daily = self.spark.table(self.lake.silver).join(F.broadcast(self.months), store.PARTITION_COL, "left_semi")
        catalog.publish(summary.monthly_summary(daily).withColumn(store.PARTITION_COL, F.col("year_month")), self.lake.gold)

    def store_cursors(self) -> None:
        """Add the high-water marks of this run's rows; readers combine those of all runs."""
        marks = cursor.high_water_marks(self.rows).withColumn("read_to", F.lit(self.as_of))
        # Named for the rows it read: a retry takes the place of a run that broke off, and of no other.
        span = f"{int(self.since.timestamp()) if self.since else 'start'}-{int(self.as_of.timestamp())}"
        marks.write.mode("overwrite").parquet(f"{self.lake.root}/cursors/span={span}")

    def finish(self) -> None:
        """Log the run: from now on its rows count as read."""
        self.spark.createDataFrame([(self.as_of,)], "read_to timestamp").write.mode("append").parquet(f"{self.lake.root}/runs")

    def result(self) -> DataFrame:
        """Summary and cursor of each month and location that this run read a valid day of."""
        days = clean_keys(self.rows).where("date IS NOT NULL")
        touched = days.select(month_key("date").alias("year_month"), "location").distinct()
        gold = self.spark.table(self.lake.gold).select(*summary.SUMMARY_COLUMNS)
        marks = self.lake.cursors(self.spark).select("location", "last_value")
        return gold.join(touched, ["year_month", "location"], "left_semi").join(marks, "location").select(*summary.SUMMARY_COLUMNS, "last_value")


def refresh(landed: DataFrame, lake: Lake, as_of: dt.datetime) -> DataFrame:
    """Run all steps and return what they changed; without new rows nothing changes."""
    run = Run(landed, lake, as_of)
    run.merge_silver()
    run.replace_gold()
    run.store_cursors()
    run.finish()
    return run.result()
