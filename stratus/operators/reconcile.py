"""Row-for-row reconciliation of two tables that should agree.

Both sides are tagged and unioned, then counted per distinct row in a single
aggregation (partial aggregates combine before the shuffle).  No join is
needed, NULL groups with NULL and NaN with NaN, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.summary import SUMMARY_COLUMNS


def multiset_difference(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """One row per distinct row whose count differs between the sides.

    ``side`` names the side holding more copies and ``surplus`` is the
    difference.  Identical inputs give no rows; swapping them swaps the sides.
    """
    cols = list(columns)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    diff = counted.filter(F.col("_l") != F.col("_r"))
    return diff.select(
        F.when(F.col("_l") > F.col("_r"), F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        *cols,
        F.abs(F.col("_l") - F.col("_r")).cast("bigint").alias("surplus"),
    )


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    """64-bit hash of a row; which columns are NULL counts, as the hash alone passes over them."""
    return F.xxhash64(F.lit(seed), *[item for name in columns for item in (F.col(name).isNull(), F.col(name))])


def partition_digests(table: DataFrame, columns: Sequence[str], part: Column, buckets: int = 64) -> DataFrame:
    """Rows and two order-free hash sums of every bucket of every partition of a table.

    A row's bucket follows from its content.  Tables with equal rows have equal digests,
    whatever their files and order, and a partition's digest is the sum of its buckets'.
    The result is small and can be stored beside a table, so that a later comparison
    need not read the table again.
    """
    total = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).alias(name)
    hashed = table.select(part.alias("part"), _row_hash(columns, 1).alias("one"), _row_hash(columns, 2).alias("two"))
    return hashed.groupBy("part", F.pmod("one", F.lit(buckets)).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"), total("one"), total("two"))


def partitioned_difference(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    part: Column,
    left_name: str = "left",
    right_name: str = "right",
    buckets: int = 64,
) -> DataFrame:
    """``multiset_difference`` for large tables that mostly agree.

    Digests of both sides are compared first, and only rows in buckets whose digests
    differ are counted in full.  Both tables are read twice, as a row's bucket follows from
    its content.  ``part`` is the partition of a row; NULL is a partition of its own.
    """
    sums = ("rows", "one", "two")
    sides = [
        partition_digests(table, columns, part, buckets).withColumns({name: F.col(name) * sign for name in sums})
        for table, sign in ((left, 1), (right, -1))
    ]
    both = sides[0].union(sides[1]).groupBy("part", "bucket").agg(*[F.sum(name).alias(name) for name in sums])
    differing = both.where(" OR ".join(f"{name} != 0" for name in sums)).select(F.col("part").alias("_part_key"), F.col("bucket").alias("_bucket"))

    def open_rows(table: DataFrame) -> DataFrame:
        same = part.eqNullSafe(F.col("_part_key")) & (F.pmod(_row_hash(columns, 1), F.lit(buckets)) == F.col("_bucket"))
        return table.join(differing, same, "left_semi")

    return multiset_difference(open_rows(left), open_rows(right), columns, left_name, right_name)


def compare_summaries(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = ("year_month", "location"),
    left_name: str = "dataframe",
    right_name: str = "sql",
) -> DataFrame:
    """Keys present on one side only, or whose measures differ (NULL equals NULL).

    Output: keys, ``status`` (``<left>_only``, ``<right>_only`` or
    ``different``) and each side's ``days_observed``.
    """
    keys = list(keys)
    measures = [c for c in SUMMARY_COLUMNS if c not in keys]
    packed = F.struct(*measures)
    tagged = left.select(*keys, F.lit(True).alias("_is_left"), packed.alias("_m")).unionByName(
        right.select(*keys, F.lit(False).alias("_is_left"), packed.alias("_m"))
    )
    grouped = tagged.groupBy(*keys).agg(
        F.first(F.when(F.col("_is_left"), F.col("_m")), ignorenulls=True).alias("_a"),
        F.first(F.when(~F.col("_is_left"), F.col("_m")), ignorenulls=True).alias("_b"),
    )
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"_a.{m}").eqNullSafe(F.col(f"_b.{m}"))
    status = (
        F.when(F.col("_b").isNull(), F.lit(f"{left_name}_only"))
        .when(F.col("_a").isNull(), F.lit(f"{right_name}_only"))
        .when(~same, F.lit("different"))
    )
    return (
        grouped.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            *keys,
            "status",
            F.col("_a.days_observed").alias(f"{left_name}_days_observed"),
            F.col("_b.days_observed").alias(f"{right_name}_days_observed"),
        )
    )
