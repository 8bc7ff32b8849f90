"""Raw text lines and response schemas, checked value by value with plain JSON parsing."""

from __future__ import annotations

import json

import pytest

from stratus.functions.columns import METRICS
from stratus.plans import queries
from stratus.sources import raw_lines
from stratus.sources.landing import LANDING_COLUMNS

# Deliberately broken or unusual lines, made up for this test.
LINES = [
    "", " \t ", "{}", "null", "[]", "NaN", '{"date":"2024-01-01"} x', '{"date":"a"}{"date":"b"}', '{"date":"a"}]', '{"a":1},{"a":2}', '{"precipitation_sum":NaN}',
    '{"date":"a","date":5,"date":"b"}', '{"date":1,"date":"b","load_id":{"x":"}"}}', '{"location":"{braces}","other":[1,{"a":2}]}', '{"location":"ü \\u00e9 \\"{"}',
    '{"Date":5,"date":null}', ' { "temperature_2m_max" : 7 , "precipitation_sum":-0.25 } ', '{"temperature_2m_max":"7","temperature_2m_min":true,"precipitation_sum":[1]}',
    '{"date":"a"', '{"date":"a",}', "{'date':'a'}", "<html>{}</html>", '{"date":"\t"}', '{"row_id":"' + "x" * 100_000 + '"}', '{"temperature_2m_max":1e3}',
]


def refuse(name):
    raise ValueError(name)


def parsed(line):
    """Problems, raw line and the seven values of one line; None for a blank one."""
    if not line.strip():
        return None
    try:
        value = json.loads(line, parse_constant=refuse)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return ["not_an_object"], line, *[None] * 7
    right = lambda name, x: x is None or (isinstance(x, int | float) and not isinstance(x, bool) if name in METRICS else isinstance(x, str))
    wrong = sorted(name for name in LANDING_COLUMNS if not right(name, value.get(name)))
    return (wrong, line, *[None] * 7) if wrong else ([], None, *[value.get(name) for name in LANDING_COLUMNS])


def test_every_line_is_typed_or_kept_with_its_problems(spark, sf001):
    stored = [r.line for r in spark.read.parquet(f"{sf001}/landing_lines.parquet").collect()]
    lines = [*LINES, *stored]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    rows = {r.n: tuple(r)[1:] for r in raw_lines.parse_lines(frame).collect()}
    assert rows == {i: expected for i, line in enumerate(lines) if (expected := parsed(line))}


def test_raw_landing_refresh_keeps_every_line(spark, sf001):
    rows = queries.raw_landing_refresh(spark, sf001).collect()
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet").collect()
    assert len(rows) == sum(bool(r.line.strip()) for r in lines) and any(r.problems for r in rows)


def schema_of(daily):
    name = {bool: "boolean", int: "number", float: "number", str: "text", dict: "object", list: "array"}
    return tuple(sorted({f"{key}:{name[type(x)]}" for key, value in daily.items() for x in (value if isinstance(value, list) else [value]) if x is not None}))
