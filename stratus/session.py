"""Session helpers: a sensible local session and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC wall clock for dates and
# audit times, adaptive execution for runtime join selection, partition
# coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "stratus", master: str | None = None, **conf: str) -> SparkSession:
    """Build or reuse a session with this package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and staged tables.

    It is the session's ``spark.checkpoint.dir``.  When that is unset (a
    bare local session) the warehouse folder is used instead and registered
    as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stratus_checkpoints"
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/stratus-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder the session names."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def job_session(spark: SparkSession) -> SparkSession:
    """A session for one job with the recommended settings, which leaves those of ``spark`` alone.

    It shares the context, the catalog and, unless recommended otherwise, the number of shuffle partitions.
    """
    own = spark.newSession()
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        own.conf.set(key, value)
    return own
