"""Column expressions shared by the operators."""

from stratus.functions.columns import (
    METRICS,
    TEMPERATURE_MAX,
    TEMPERATURE_MIN,
    iso_day,
    is_nan,
    month_key,
    same_value,
)

__all__ = [
    "METRICS",
    "TEMPERATURE_MAX",
    "TEMPERATURE_MIN",
    "iso_day",
    "is_nan",
    "month_key",
    "same_value",
]
