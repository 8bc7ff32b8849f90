"""Streaming refresh jobs over the landing stream.

Every job keeps its state in stored tables or in Spark's checkpointed state
store, and writes idempotently: a re-run of a micro-batch after a failure
leaves the same result.

* Latest-row state is merged with a version guard on (load id, arrival time,
  file, row id), so late or replayed files never undo newer data and the
  final state does not depend on batch sizes or arrival order.
* Monthly summaries are recomputed from the daily state for the months a
  batch touches and replace only those months.
* Quarantine rows are written per batch into a partition of their own.
* Cursors and per-load metrics store per-batch partial aggregates, which
  readers combine; counts stay exact because each batch owns its folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS, iso_day
from stratus.operators import dedupe, merge, quality, summary
from stratus.operators.clean import clean_keys
from stratus.sources import store
from stratus.streaming.source import landing_stream, run_available

# Columns of a latest-row state table: the silver row plus the tie-breaks of its winning copy.
STATE_VERSION = ("ingestion_load_id", "_landed_at", "_source_file", "_row_id")
STATE_COLUMNS = ("date", "location", *METRICS, *STATE_VERSION)
SILVER_OUTPUT = ("date", "location", *METRICS, "ingestion_load_id")


@dataclass(frozen=True)
class StreamTables:
    """Where one streaming job keeps its state and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def gated(self) -> str:
        return f"{self.root}/gated"

    @property
    def keyed(self) -> str:
        return f"{self.root}/keyed"


def batch_latest(batch: DataFrame) -> DataFrame:
    """A batch's newest copy per (date, location), shaped as state rows."""
    latest = dedupe.latest_per_key(clean_keys(batch), ("date", "location"), dedupe.latest_load_order())
    return latest.select(
        "date",
        "location",
        *METRICS,
        F.col("load_id").alias("ingestion_load_id"),
        F.col("landed_at").alias("_landed_at"),
        F.col("source_file").alias("_source_file"),
        F.col("row_id").alias("_row_id"),
    )


def merge_latest(rows: DataFrame, tables: StreamTables) -> DataFrame:
    """Upsert state rows into the daily state with the version guard; returns touched months."""
    # Rows come from a top-1 per key, so their keys are unique by construction.
    return merge.upsert(rows, tables.daily, version_col=STATE_VERSION, check_unique=False)


def refresh_touched_months(spark: SparkSession, tables: StreamTables, touched: DataFrame) -> None:
    """Recompute the summary of touched months from the daily state and replace them in gold.

    A batch of which no row was accepted touches none, and there may be no daily state yet.
    """
    if touched.isEmpty():
        return
    stored = spark.read.option("mergeSchema", "true").parquet(tables.daily)
    daily = stored.join(F.broadcast(touched), store.PARTITION_COL, "left_semi")  # daily rows are summed up where they are read
    gold = summary.monthly_summary(daily).withColumn(
        store.PARTITION_COL, F.coalesce(F.col("year_month"), F.lit("none"))
    )
    store.publish_partitions(gold, tables.gold)


def gate_batch(batch: DataFrame, known_locations: DataFrame, tables: StreamTables, batch_id: int) -> DataFrame:
    """Write a batch's rows, with reasons, into its own partition; returns the accepted rows."""
    flagged = quality.split_by_rules(batch, known_locations)
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("quarantined"))
    part = f"{tables.gated}/batch={batch_id}"
    gated = flagged.withColumn("outcome", outcome).drop("accepted")
    # Each task writes the rows that it read: bringing those of an outcome together would leave most tasks idle.
    gated.write.mode("overwrite").partitionBy("outcome").parquet(part)
    stored = batch.sparkSession.read.parquet(part)
    return stored.filter(F.col("outcome") == "accepted").drop("outcome", "reasons")


# ------------------------------------------------------------------ jobs


def stream_latest(spark: SparkSession, landing_root: str, tables: StreamTables, max_files: int | None = None) -> None:
    """Keep the latest row per (date, location) current from the landing stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch_latest(batch), tables)

    run_available(landing_stream(spark, landing_root, max_files), process, tables.checkpoint)


def latest_state(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return store.read(spark, tables.daily, SILVER_OUTPUT)


def stream_monthly_summary(spark: SparkSession, landing_root: str, tables: StreamTables, max_files: int | None = None) -> None:
    """Keep the monthly summary current: merge daily state, then recompute touched months."""

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = merge_latest(batch_latest(batch), tables)
        refresh_touched_months(batch.sparkSession, tables, touched)

    run_available(landing_stream(spark, landing_root, max_files), process, tables.checkpoint)


def monthly_state(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return store.read(spark, tables.gold, summary.SUMMARY_COLUMNS)


def stream_quarantine(
    spark: SparkSession, landing_root: str, known_locations: DataFrame, tables: StreamTables, max_files: int | None = None
) -> None:
    """Gate landing rows as they arrive: accepted rows go on, rejected rows to quarantine."""

    def process(batch: DataFrame, batch_id: int) -> None:
        gate_batch(batch, known_locations, tables, batch_id)

    run_available(landing_stream(spark, landing_root, max_files), process, tables.checkpoint)


def quarantine_state(spark: SparkSession, tables: StreamTables) -> DataFrame:
    rejected = spark.read.parquet(tables.gated).filter(F.col("outcome") == "quarantined")
    return quality.quarantine_summary(rejected)


def refresh_on_arrival(
    spark: SparkSession,
    landing_root: str,
    known_locations: DataFrame,
    tables: StreamTables,
    max_files: int | None = None,
) -> None:
    """Gate, dedupe and merge arriving rows into silver (``tables.daily``) with the
    version guard, then recompute the touched gold months from silver."""

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted = gate_batch(batch, known_locations, tables, batch_id)
        touched = merge_latest(batch_latest(accepted), tables)
        refresh_touched_months(batch.sparkSession, tables, touched)

    run_available(landing_stream(spark, landing_root, max_files), process, tables.checkpoint)


def _write_partials(partials: DataFrame, tables: StreamTables, batch_id: int) -> None:
    """Store a batch's partial aggregates in the batch's own folder (a replay rewrites it)."""
    partials.write.mode("overwrite").parquet(f"{tables.keyed}/batch={batch_id}")


def stream_cursor(spark: SparkSession, landing_root: str, tables: StreamTables, max_files: int | None = None) -> None:
    """Each location's high-water mark and row count.

    Every batch stores its own per-location maximum and count; readers combine
    the partials, so batches never rewrite earlier results.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        partials = batch.filter(F.col("location").isNotNull()).groupBy("location").agg(
            F.max(iso_day("date")).alias("last_value"), F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        _write_partials(partials, tables, batch_id)

    run_available(landing_stream(spark, landing_root, max_files), process, tables.checkpoint)


def cursor_state(spark: SparkSession, tables: StreamTables) -> DataFrame:
    partials = spark.read.parquet(tables.keyed)
    return partials.groupBy("location").agg(
        F.max("last_value").alias("last_value"), F.sum("rows").cast("bigint").alias("rows")
    )


def stream_load_metrics(spark: SparkSession, landing_root: str, tables: StreamTables, max_files: int | None = None) -> None:
    """Per-load arrival metrics: each batch stores per (load, file) partials."""

    def process(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy("load_id", "source_file").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        _write_partials(partials, tables, batch_id)

    run_available(landing_stream(spark, landing_root, max_files), process, tables.checkpoint)


def load_metrics_state(spark: SparkSession, tables: StreamTables) -> DataFrame:
    partials = spark.read.parquet(tables.keyed)
    return partials.groupBy("load_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
