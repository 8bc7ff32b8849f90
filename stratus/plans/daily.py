"""One day's run of the whole chain: plan, fetch, land, then bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.plans import ingest, refresh
from stratus.plans.layout import Layout


def run_day(entities: DataFrame, layout: Layout, load_id: str, as_of=None, **fetching) -> list[refresh.LayerRun]:
    """Land what is new as of ``as_of`` and refresh every layer; a failure raises and stops the day.

    ``fetching`` is handed to :func:`stratus.plans.ingest.fetch_and_land`.
    """
    ingest.fetch_and_land(entities.sparkSession, entities, layout.landing, load_id, as_of, **fetching)
    return refresh.refresh_all(layout.landing, entities.select("location"), layout)
