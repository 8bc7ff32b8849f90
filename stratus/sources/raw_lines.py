"""Typed landing rows from raw text lines, without losing a broken line or a mistyped value."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import METRICS
from stratus.sources import api
from stratus.sources.landing import LANDING_COLUMNS

# A line with no brace but its first and last: if it parses, then as one whole object.
_PLAIN_OBJECT = r"^\s*\{[^{}]*\}\s*$"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _one_object(line: str | None) -> str | None:
    """The line as an object in which every name occurs once, the last counting; None if it isn't one object."""
    if line is None:
        return None
    try:
        value = json.loads(line, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return json.dumps(value) if isinstance(value, dict) else None


def _only_objects(lines: pd.Series) -> pd.Series:
    return lines.map(_one_object, na_action="ignore").astype(object)


def _is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per line that isn't blank: the landing columns, or ``problems`` and the ``raw_line``.

    ``problems`` is ``not_an_object`` for a line that isn't exactly one JSON object, else the sorted
    names of known fields of the wrong type: metrics must be numbers, the others text.  With
    problems all landing columns are NULL and ``raw_line`` is the line as it was; without, ``raw_line``
    is NULL.  Null and absent fields are right, unknown ones ignored.  Of a repeated name the last counts.

    Ordinary lines are parsed by Spark.  Python looks only at those that Spark can't parse, or
    whose braces leave open whether something follows the object.
    """
    checked = F.pandas_udf(_only_objects, "string")
    text = F.col(line)
    plain = text.rlike(_PLAIN_OBJECT) & F.try_parse_json(text).isNotNull()
    kept = lines.where(text.rlike(r"\S")).withColumn("_plain", plain)
    kept = kept.withColumn("_object", F.coalesce(F.when(F.col("_plain"), text), checked(F.when(~F.col("_plain"), text))))
    kept = kept.withColumn("_fields", F.try_variant_get(F.try_parse_json("_object"), "$", "map<string,variant>"))

    def wrong(name: str) -> Column:
        value = F.col("_fields")[name]
        right = api.is_number(value) if name in METRICS else _is_text(value)
        return F.when(value.isNotNull() & ~F.is_variant_null(value) & ~right, F.lit(name))

    problems = F.when(F.col("_fields").isNull(), F.array(F.lit("not_an_object"))).otherwise(
        F.array_compact(F.array(*[wrong(name) for name in sorted(LANDING_COLUMNS)]))
    )
    judged = kept.withColumn("problems", problems)
    right = F.size("problems") == 0
    typed = [
        F.when(right, F.try_variant_get(F.col("_fields")[name], "$", "double" if name in METRICS else "string")).alias(name)
        for name in LANDING_COLUMNS
    ]
    others = [name for name in lines.columns if name != line and name not in LANDING_COLUMNS]
    return judged.select(*others, "problems", F.when(~right, text).alias("raw_line"), *typed)
