"""The landing folder as a file stream.

Lines may carry their own provenance (``source_file``, ``landed_at``); when
they do not, the file's path and modification time are used.  Each file is
read in exactly one committed micro-batch: the checkpoint records which files
a batch took, so a restart continues where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratus.sources.landing import ARRIVAL_SCHEMA, TIMESTAMP_FORMAT, with_arrival


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of every data file arriving under ``root`` (bookkeeping folders skipped)."""
    reader = (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_arrival(reader.json(root))


def run_available(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process every file available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
