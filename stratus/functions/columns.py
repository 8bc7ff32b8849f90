"""Scalar column forms used throughout the package.

All of them are Spark built-ins composed into expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three daily metrics of a weather observation, in table order.
METRICS = ("temperature_2m_max", "temperature_2m_min", "precipitation_sum")
TEMPERATURE_MAX, TEMPERATURE_MIN, PRECIPITATION = METRICS

# Plausible temperature range in degrees Celsius, bounds inclusive.
MIN_PLAUSIBLE_TEMP_C = -90.0
MAX_PLAUSIBLE_TEMP_C = 60.0

_ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(text: str | Column) -> Column:
    """DATE of a day written as ``YYYY-MM-DD`` (surrounding spaces allowed).

    Anything else -- other layouts, impossible days such as ``2023-02-31``,
    empty strings or NULL -- gives NULL instead of failing the job.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_ISO_DAY_PATTERN), F.try_to_date(trimmed, "yyyy-MM-dd"))


def is_nan(c: str | Column) -> Column:
    """True for NaN, false for numbers and NULL."""
    return F.coalesce(F.isnan(_col(c)), F.lit(False))


def month_key(date: str | Column) -> Column:
    """Calendar month of a DATE as ``yyyy-MM``; NULL stays NULL."""
    return F.date_format(_col(date), "yyyy-MM")


def same_value(a: str | Column, b: str | Column) -> Column:
    """Equality where NULL equals NULL and NaN equals NaN (Spark's ``<=>``)."""
    return _col(a).eqNullSafe(_col(b))


_SAFE_NAME = r"^[a-z0-9_]{1,100}$"


def path_safe(value: str | Column) -> Column:
    """A directory-name-safe stand-in for a value, one-to-one in practice.

    Plain lower-case names are kept; anything else (NULL, spaces, upper case,
    non-ASCII, very long names) becomes ``~`` plus 24 hex digits of its
    SHA-256, so every value maps to a short, portable folder name.
    """
    c = _col(value)
    hashed = F.concat(F.lit("~"), F.substring(F.sha2(F.coalesce(F.concat(F.lit("v:"), c), F.lit("null")), 256), 1, 24))
    return F.when(c.rlike(_SAFE_NAME), c).otherwise(hashed)
