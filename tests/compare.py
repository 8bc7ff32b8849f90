"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "locations",
    "loads",
    "landing_rows",
    "api_responses",
    "landing_lines",
    "daily_weather",
    "daily_weather_sql",
    "table_snapshots",
    "table_files",
)


def data_dir(scale: str) -> str:
    """Folder of one data set under TEST_DATA_DIR (``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalized(rows, columns: list[str], all_columns: list[str]) -> Counter:
    idx = [all_columns.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(spark_df, sql: str, root: str, ignore: tuple[str, ...] = ()) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB), compared as multisets on shared columns."""
    names, ref_rows = duckdb_rows(sql, root)
    columns = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    got = normalized([tuple(r) for r in spark_df.collect()], columns, spark_df.columns)
    want = normalized(ref_rows, columns, names)
    return got - want, want - got
