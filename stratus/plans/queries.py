"""Named read-only queries over a data set folder.

Each function takes ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` per table, and returns a lazy DataFrame.  Nothing is
collected; the caller decides when and how to run it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS, PRECIPITATION, TEMPERATURE_MAX, TEMPERATURE_MIN, iso_day
from stratus.operators import (
    approx,
    clean,
    dedupe,
    history,
    loads,
    models,
    normals,
    ordering,
    profile,
    quality,
    reconcile,
    upkeep,
)
from stratus.plans import gating, incremental, layer_tests, raw_landing, refresh
from stratus.plans.layout import fresh_layout
from stratus.session import job_session, new_workspace
from stratus.sources import landing, store
from stratus.sources.tables import landing_rows, locations, read_table

SILVER_COLUMNS = ("date", "location", *METRICS, "ingestion_load_id")


# ------------------------------------------------------------ cleaning and summaries


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with both keys present, unchanged."""
    return clean.drop_null_keys(landing_rows(spark, root))


def typed_projection(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows cast to the silver shape, stamped with the run time."""
    return clean.typed_projection(landing_rows(spark, root))


def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest load's row per (date, location)."""
    return dedupe.dedupe_latest(landing_rows(spark, root))


def ordered_readback(spark: SparkSession, root: str) -> DataFrame:
    """One location's landed series in date order, numbered from 1.

    The location is the first known entity in binary order.  The single
    location is resolved with a semi-join on a one-row frame, so the scan is
    filtered on every executor without a driver round trip, and numbering is
    distributed (see :mod:`stratus.operators.ordering`).
    """
    first = locations(spark, root).agg(F.min("location").alias("location"))
    rows = landing_rows(spark, root).join(first, on="location", how="left_semi")
    order = [F.col(c).asc_nulls_first() for c in ("date", "load_id", "row_id", "source_file", "landed_at")]
    return ordering.ordered_sequence(rows, order).select("seq", "date", *METRICS, "load_id")


# ------------------------------------------------------------ keys and counts


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(date, location) text keys landed more than once, with their counts."""
    return profile.duplicate_keys(landing_rows(spark, root))


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored layer."""
    return profile.row_counts(
        {name: read_table(spark, root, name) for name in ("landing_rows", "daily_weather", "daily_weather_sql")}
    )


# ------------------------------------------------------------ quality checks


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every landed column."""
    return profile.null_counts(landing_rows(spark, root))


def check_in_set(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose location is not a known entity."""
    rule = quality.in_table("location", locations(spark, root).select("location"), "location")
    return quality.column_report(landing_rows(spark, root), [rule])


def check_between(spark: SparkSession, root: str) -> DataFrame:
    """Landed metric values outside their plausible inclusive ranges, NaN included."""
    rules = [
        quality.between(TEMPERATURE_MAX, -90.0, 60.0, TEMPERATURE_MAX),
        quality.between(TEMPERATURE_MIN, -90.0, 60.0, TEMPERATURE_MIN),
        quality.between(PRECIPITATION, 0.0, None, PRECIPITATION),
    ]
    return quality.column_report(landing_rows(spark, root), rules)


def check_compound_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the SQL path's silver whose (date, location) repeats, every copy counted."""
    rule = quality.unique(("date", "location"), "date,location")
    return quality.column_report(read_table(spark, root, "daily_weather_sql"), [rule])


def check_column_pair(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose maximum temperature is below the minimum."""
    rule = quality.column_pair_ge(TEMPERATURE_MAX, TEMPERATURE_MIN, True, f"{TEMPERATURE_MAX},{TEMPERATURE_MIN}")
    return quality.column_report(landing_rows(spark, root), [rule])


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The silver suite's report over the DataFrame path's silver table."""
    return quality.silver_report(read_table(spark, root, "daily_weather"))


def silver_suite(spark: SparkSession, root: str) -> DataFrame:
    """The silver suite's report over the SQL path's silver table."""
    return quality.silver_report(read_table(spark, root, "daily_weather_sql"))


def landing_suite(spark: SparkSession, root: str) -> DataFrame:
    """The seven landing rules per load, so bad loads can be found and replayed."""
    known = locations(spark, root).select("location")
    return quality.landing_report(landing_rows(spark, root), known, group_by=("load_id",))


# ------------------------------------------------------------ reconciliation


def reconcile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows of each silver path over the other, audit times left out."""
    return reconcile.multiset_difference(
        read_table(spark, root, "daily_weather"),
        read_table(spark, root, "daily_weather_sql"),
        SILVER_COLUMNS,
        "dataframe",
        "sql",
    )


def partition_digest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The same surplus rows, comparing rows only where the digests of a month's buckets differ."""
    return reconcile.partitioned_difference(
        read_table(spark, root, "daily_weather"),
        read_table(spark, root, "daily_weather_sql"),
        SILVER_COLUMNS,
        F.trunc("date", "month"),
        "dataframe",
        "sql",
    )


# ------------------------------------------------------------ ingestion side

# Day the repeatable planning queries treat as "today" (UTC).
PLANNING_AS_OF = "2026-01-01"
# Load id stamped on rows replayed from recorded responses.
REPLAY_LOAD_ID = "1767232800.5"


# ------------------------------------------------------------ loads and series


def load_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every load from its record and its landed rows, with a health flag."""
    return loads.load_summary(read_table(spark, root, "loads"), landing_rows(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that arrived over an hour after their load started."""
    return loads.late_files(landing_rows(spark, root), read_table(spark, root, "loads"))


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Days whose values a later load changed."""
    return loads.corrections(landing_rows(spark, root))


# ------------------------------------------------------------ table upkeep

# Instant the repeatable upkeep queries treat as "now".
UPKEEP_AS_OF = "2026-01-01T00:00:00+00:00"


def file_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """File-size profile of every stored table."""
    return upkeep.file_profile(read_table(spark, root, "table_files"))


def compact_files(spark: SparkSession, root: str) -> DataFrame:
    """Small-file compaction plan per table partition."""
    return upkeep.compaction_plan(read_table(spark, root, "table_files"))


def retain_versions(spark: SparkSession, root: str) -> DataFrame:
    """Table versions the seven-day, keep-five rule expires."""
    snaps = read_table(spark, root, "table_snapshots")
    expired = upkeep.expired_versions(snaps, UPKEEP_AS_OF, "committed_at", "snapshot_id", ("table_name",))
    return expired.select("table_name", "snapshot_id", "committed_at")


def load_history_retention(spark: SparkSession, root: str) -> DataFrame:
    """Load records the seven-day, keep-five rule allows dropping."""
    expired = upkeep.expired_versions(read_table(spark, root, "loads"), UPKEEP_AS_OF, "started_at", "load_id")
    return expired.select("load_id", "started_at", "status")


def snapshot_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Current version chain of every table, and snapshots left on dead branches."""
    return upkeep.lineage(read_table(spark, root, "table_snapshots"))


def table_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Upkeep report per table: versions expired and files compacted."""
    return upkeep.maintenance_report(
        read_table(spark, root, "table_snapshots"), read_table(spark, root, "table_files"), UPKEEP_AS_OF
    )


# ------------------------------------------------------------ approximate statistics


def approx_monthly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly median and 90th percentile of the daily maximum temperature."""
    return approx.monthly_quantiles(dedupe.dedupe_latest(landing_rows(spark, root)))


def approx_distinct_rows_per_load(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct row ids per load next to exact row counts."""
    return approx.distinct_per_group(landing_rows(spark, root), "load_id", "row_id")


def sampled_landing_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL rates of the landed columns estimated from a 1% Bernoulli sample."""
    return approx.sampled_null_fractions(landing_rows(spark, root), 0.01)


# ------------------------------------------------------------ jobs that write
# These write their results under a fresh folder inside the session's shared
# folder (``spark.checkpoint.dir``) and return what they wrote.


def landing_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed rows as one load into an empty landing folder and read them back."""
    layout = fresh_layout(spark, "landing")
    rows = landing_rows(spark, root).select(*landing.LANDING_COLUMNS)
    landing.append_landing(rows, layout.landing)
    return landing.scan_landing(spark, layout.landing)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine landed rows that break any rule, with their reasons; pass the rest on."""
    layout = fresh_layout(spark, "gate")
    return gating.gate_rows(landing_rows(spark, root), locations(spark, root).select("location"), layout)


# ------------------------------------------------------------ learned checks

# Day of month whose clean rows are held out to measure the fill model.
HOLDOUT_DAY = 15


# ------------------------------------------------------------ landing health


def retry_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files landed again under a retry name, and whether each is an exact copy of its original."""
    return loads.retry_file_audit(landing_rows(spark, root))


# ------------------------------------------------------------ history, reports and repairs


def daily_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each day's values with the time it was in force."""
    return history.value_history(landing_rows(spark, root))


# ------------------------------------------------------------ keeping layers right

# When the repeated refresh runs, at midnight UTC.
REFRESH_TIMES = ("2024-07-01", "2025-01-01", "2026-02-01")
# Loads started from the first moment to before the second are withdrawn.
WITHDRAWN_FROM, WITHDRAWN_TO = "2025-06-01", "2025-07-01"


def raw_landing_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every raw landing line as a typed row, or with its problems and its text."""
    return raw_landing.load_lines(read_table(spark, root, "landing_lines"), fresh_layout(spark, "lines"))


def layer_test_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every row of silver or landing that another layer, the load log or the list of locations contradicts."""
    silver, loads_log = read_table(spark, root, "daily_weather"), read_table(spark, root, "loads")
    return quality.failing_rows(layer_tests.layer_tests(landing_rows(spark, root), silver, loads_log, locations(spark, root)))
