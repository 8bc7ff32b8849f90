"""Layer tables in the session's catalog: a namespace, partitioned tables, and publishing into them.

A table created here can be read by name from SQL and from other sessions of a shared catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratus.sources.store import PARTITION_COL

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class StaticOverwrite(RuntimeError):
    """The session would empty a whole table to replace some of its partitions."""


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace for tables under ``location``; an existing one stays as it is."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{location}'")


def create_table(spark: SparkSession, name: str, schema: StructType) -> bool:
    """Create an empty table ``namespace.table``, partitioned by ``_part``; returns False, and changes nothing, if there is one."""
    if spark.catalog.tableExists(name):
        return False
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields if field.name != PARTITION_COL)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {PARTITION_COL} string) USING parquet PARTITIONED BY ({PARTITION_COL})")
    return True


def publish(rows: DataFrame, name: str, placed: bool = False) -> None:
    """Replace exactly the partitions present in ``rows``, which may read the table itself.

    Columns are matched by name.  Refused unless the session overwrites partitions dynamically:
    otherwise Spark would drop every partition that ``rows`` lacks.  With ``placed`` each task
    writes the rows that it holds.
    """
    spark = rows.sparkSession
    if spark.conf.get(OVERWRITE_MODE).lower() != "dynamic":
        raise StaticOverwrite(f"publishing into {name} needs {OVERWRITE_MODE}=dynamic")
    ordered = rows.select(spark.table(name).columns)
    (ordered if placed else ordered.hint("rebalance", PARTITION_COL)).write.insertInto(name, overwrite=True)
