"""Keys, counts and column profiles of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("date", "location")) -> DataFrame:
    """Keys occurring more than once, with ``row_count``; NULL is a value of its own."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, every repeat counted."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``column, element_count, unexpected_count`` (NULLs), ``success``; one scan."""
    cols = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"_z{i}").cast("bigint").alias("unexpected_count")) for i, c in enumerate(cols)]
    )
    return agg.select(F.col("_n").cast("bigint").alias("element_count"), F.inline(entries)).select(
        "column", "element_count", "unexpected_count", (F.col("unexpected_count") == 0).alias("success")
    )
