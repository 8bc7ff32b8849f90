"""Where the layer tables of one deployment live."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from stratus.session import new_workspace


@dataclass(frozen=True)
class Layout:
    """Folders of the landing zone and of every stored layer under one root."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing/weather"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/weather_daily_raw"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/weather_daily"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/monthly_location_climate_summary"

    @property
    def sql_silver(self) -> str:
        return f"{self.root}/sql_silver/weather_daily"

    @property
    def sql_gold(self) -> str:
        return f"{self.root}/sql_gold/monthly_location_climate_summary"

    @property
    def accepted(self) -> str:
        return f"{self.root}/gated/landing_rows_accepted"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/gated/landing_rows_quarantine"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_streaming_checkpoints"

    @property
    def scratch(self) -> str:
        return f"{self.root}/_staging"


def fresh_layout(spark: SparkSession, label: str = "lake") -> Layout:
    """A new, empty layout under the session's shared folder."""
    return Layout(new_workspace(spark, label))
