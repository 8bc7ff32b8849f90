"""Load history: per-load summaries, late files and value corrections between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS, iso_day
from stratus.operators.clean import clean_keys
from stratus.operators.dedupe import latest_per_key


def load_summary(loads: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per non-NULL load id in the load log or the landed rows.

    Landed rows are first reduced per (load, file, location), so the distinct
    counts run over that much smaller frame and a very large load (such as an
    initial backfill) is pre-aggregated before any shuffle.
    """
    per_file = (
        landed.filter(F.col("load_id").isNotNull())
        .groupBy("load_id", "source_file", "location")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(iso_day("date")).alias("_first"),
            F.max(iso_day("date")).alias("_last"),
            F.max("landed_at").alias("_landed"),
        )
    )
    per_load = per_file.groupBy("load_id").agg(
        F.sum("_n").cast("bigint").alias("_rows"),
        F.count_distinct("source_file").cast("bigint").alias("_files"),
        F.count_distinct("location").cast("bigint").alias("_locations"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.max("_landed").alias("last_landed_at"),
    )
    record = loads.select("load_id", "status", F.lit(True).alias("_recorded")).filter(F.col("load_id").isNotNull())
    joined = record.join(per_load, on="load_id", how="full")
    rows = F.coalesce(F.col("_rows"), F.lit(0).cast("bigint"))
    flag = (
        F.when(F.col("_recorded").isNull(), F.lit("no_record"))
        .when((F.col("status") == "failed") & (rows > 0), F.lit("failed_with_rows"))
        .when(rows == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "load_id",
        "status",
        rows.alias("rows"),
        F.coalesce(F.col("_files"), F.lit(0).cast("bigint")).alias("files"),
        F.coalesce(F.col("_locations"), F.lit(0).cast("bigint")).alias("locations"),
        "first_date",
        "last_date",
        "last_landed_at",
        flag.alias("flag"),
    )


def late_files(landed: DataFrame, loads: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Landing files that arrived more than ``threshold_seconds`` after their load started."""
    per_file = landed.groupBy("source_file").agg(
        F.max("load_id").alias("load_id"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    started = loads.select("load_id", "started_at")
    lateness = F.floor((F.unix_micros("landed_at") - F.unix_micros("started_at")) / F.lit(1_000_000)).cast("bigint")
    return (
        per_file.join(started, on="load_id")
        .withColumn("lateness_seconds", lateness)
        .filter(F.col("lateness_seconds") > threshold_seconds)
        .select("source_file", "load_id", "started_at", "landed_at", "lateness_seconds", "rows")
    )


def corrections(landed: DataFrame) -> DataFrame:
    """Days whose values changed between the winning load and the load before it.

    First the best copy per (date, location, load) is kept (latest arrival,
    then greatest file and row id) -- a top-1 that is limited before the
    shuffle -- then the two newest loads of each day are compared, NULL
    equal to NULL and NaN equal to NaN.
    """
    cleaned = clean_keys(landed).filter(F.col("date").isNotNull() & F.col("load_id").isNotNull())
    best = latest_per_key(
        cleaned,
        ("date", "location", "load_id"),
        (F.col("landed_at").desc(), F.col("source_file").desc(), F.col("row_id").desc()),
    ).select("date", "location", "load_id", *METRICS)
    newest_first = Window.partitionBy("date", "location").orderBy(F.col("load_id").desc())
    paired = best.select(
        "*",
        F.row_number().over(newest_first).alias("_rank"),
        F.lead("load_id").over(newest_first).alias("previous_load_id"),
        *[F.lead(m).over(newest_first).alias(f"prev_{m}") for m in METRICS],
    ).filter((F.col("_rank") == 1) & F.col("previous_load_id").isNotNull())
    same = F.lit(True)
    for m in METRICS:
        same = same & F.col(m).eqNullSafe(F.col(f"prev_{m}"))
    return paired.filter(~same).select(
        "date",
        "location",
        "previous_load_id",
        F.col("load_id").alias("latest_load_id"),
        *[f"prev_{m}" for m in METRICS],
        *METRICS,
    )


RETRY_SUFFIX = ".retry.jsonl.gz"
ORIGINAL_SUFFIX = ".jsonl.gz"


def retry_file_audit(landed: DataFrame) -> DataFrame:
    """Compare every file landed again under a retry name with its original.

    Each file is reduced in one aggregation to its row count and an
    order-independent fingerprint (the exact decimal sum of a 64-bit hash of
    every whole row); a retry file is ``identical`` when both match its
    original's.  The pairing then joins per-file summaries only.
    """
    content = F.xxhash64(
        "date", "location", *METRICS, "load_id", "row_id",
        *[F.isnull(c) for c in ("date", "location", *METRICS, "load_id", "row_id")],
    )
    per_file = landed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(content.cast("decimal(38,0)")).alias("fingerprint"),
        F.max("load_id").alias("load_id"),
    )
    retries = per_file.filter(F.col("source_file").endswith(RETRY_SUFFIX)).select(
        F.col("source_file").alias("retry_file"),
        F.regexp_replace("source_file", r"\.retry\.jsonl\.gz$", ORIGINAL_SUFFIX).alias("original_file"),
        "load_id",
        F.col("rows").alias("retry_rows"),
        F.col("fingerprint").alias("_retry_fp"),
    )
    originals = per_file.select(
        F.col("source_file").alias("original_file"), F.col("rows").alias("original_rows"), F.col("fingerprint").alias("_orig_fp")
    )
    joined = retries.join(originals, "original_file", "left")
    identical = F.coalesce(
        (F.col("retry_rows") == F.col("original_rows")) & (F.col("_retry_fp") == F.col("_orig_fp")), F.lit(False)
    )
    return joined.select("retry_file", "original_file", "load_id", "retry_rows", "original_rows", identical.alias("identical"))
