"""Load raw landing lines: typed rows go on to bronze, everything else to quarantine with its text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.plans.layout import Layout
from stratus.sources import raw_lines
from stratus.sources.landing import LANDING_COLUMNS


class LinesLost(RuntimeError):
    """Typed and quarantined lines do not add up to the input."""


def load_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines (``source_file``, ``line_number``, ``line``), store them, and return this run's.

    All go into one table with a partition for each outcome: ``bronze`` holds the typed rows with their
    source file and the ingest time, ``quarantine`` the lines with problems.  Both are written by one job,
    so a failed run leaves neither.  The job checks that no line with text is missing.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex
    parsed = raw_lines.parse_lines(lines).withColumn("outcome", F.when(F.size("problems") == 0, "bronze").otherwise("quarantine"))
    stored = f"{layout.root}/raw_landing"
    stamped = parsed.withColumns(
        {"run": F.lit(run), "_bronze_ingested_at": F.current_timestamp(), "_bronze_source_file": F.col("source_file")}
    )
    stamped.write.mode("append").partitionBy("outcome", "run").parquet(stored)
    rows = spark.read.parquet(stored).where(F.col("run") == run)
    kept, given = rows.count(), lines.where(F.col("line").rlike(r"\S")).count()
    if kept != given:
        raise LinesLost(f"{given} lines with text, but {kept} stored")
    return rows.select("source_file", "line_number", "problems", "raw_line", *LANDING_COLUMNS)
