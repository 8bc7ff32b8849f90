"""Recover the keys of rejected landing rows from their text and their file's path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import iso_day
from stratus.operators import quality

# .../daily_weather_LOCATION/LOAD.N.jsonl.gz, where LOAD holds a dot; retried files end in .retry.jsonl.gz.
LANDING_PATH = r"(?:^|/)daily_weather_([^/]+)/([^/]*\.[^/]*)\.[0-9]+(?:\.retry)?\.jsonl\.gz$"
# Year, month and day, parted by dashes, by slashes or not at all.
DAY_TEXT = r"^([0-9]{4})(-|/|)([0-9]{2})\2([0-9]{2})$"


def repair_keys(rows: DataFrame) -> DataFrame:
    """Mend ``date``, ``location`` and ``load_id`` where text or path settle them; metrics never change.

    A location is taken from the path when it is NULL or differs from it only in case and
    surrounding spaces, a load id when it is NULL.  What can't be mended stays as it was.
    """
    text = F.trim("date")
    day = iso_day(F.when(text.rlike(DAY_TEXT), F.regexp_replace(text, DAY_TEXT, "$1-$3-$4")))
    # An empty match means that the path names nothing.
    place, load = (F.nullif(F.regexp_extract("source_file", LANDING_PATH, part), F.lit("")) for part in (1, 2))
    same_place = F.col("location").isNull() | (F.lower(F.trim("location")) == place)
    return rows.withColumns(
        {
            "date": F.coalesce(day.cast("string"), F.col("date")),
            "location": F.when(same_place, F.coalesce(place, F.col("location"))).otherwise(F.col("location")),
            "load_id": F.coalesce(F.col("load_id"), load),
        }
    )


def repair_rows(rejected: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Mend rejected rows, one per (row_id, source_file), and judge them again.

    Adds ``status`` (``repaired`` or ``rejected``) and the ``reasons`` that still hold.
    """
    single = rejected.drop("reasons").dropDuplicates(["row_id", "source_file"])
    judged = quality.with_reasons(repair_keys(single), known_locations)
    return judged.withColumn("status", F.when(F.size("reasons") == 0, "repaired").otherwise("rejected"))
