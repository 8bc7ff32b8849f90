"""Layer refresh jobs: landing to bronze, bronze to silver, silver to gold.

Each job gates its input with a rule suite before writing; a failed gate
raises :class:`RefreshFailed` with its report and leaves the layer (and every later layer)
as it was.  Layers talk to each other only through stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from stratus.operators import dedupe, merge, quality, summary
from stratus.plans.layout import Layout
from stratus.session import ensure_checkpoint_dir
from stratus.sources import landing, store

REPORT_SCHEMA = StructType(
    [
        StructField("suite", StringType()),
        StructField("rule", StringType()),
        StructField("element_count", LongType()),
        StructField("unexpected_count", LongType()),
        StructField("success", BooleanType()),
    ]
)


@dataclass
class LayerRun:
    """Outcome of one layer job: the gate report, whether it wrote, and the layer size after."""

    layer: str
    report: list = field(default_factory=list)
    written: bool = False
    row_count: int | None = None

    @property
    def passed(self) -> bool:
        return all(r["success"] for r in self.report)


class RefreshFailed(quality.QualityGateError):
    """A gate stopped the refresh; ``runs`` holds the layers up to the one that failed."""

    def __init__(self, runs: list[LayerRun]) -> None:
        super().__init__(runs[-1].layer, runs[-1].report)
        self.runs = runs


def report_frame(spark: SparkSession, runs: list[LayerRun]) -> DataFrame:
    """The collected gate reports of ``runs`` as one small DataFrame, in run order."""
    rows = [tuple(r[c] for c in REPORT_SCHEMA.fieldNames()) for run in runs for r in run.report]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def refresh_bronze(landed: DataFrame, known_locations: DataFrame, layout: Layout) -> LayerRun:
    """Gate landed rows (with provenance) and replace bronze only when all seven rules pass."""
    spark = landed.sparkSession
    run = LayerRun("bronze", quality.collect_report(quality.landing_report(landed, known_locations)))
    if not run.passed:
        raise RefreshFailed([run])
    run.row_count = store.replace(landed, layout.bronze)
    run.written = True
    return run


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Latest load's row per (date, location) from bronze, NULL dates kept so the gate sees them."""
    latest = dedupe.latest_landed(bronze)
    return latest.select(
        "date",
        "location",
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
        F.col("load_id").alias("ingestion_load_id"),
    )


def refresh_silver(bronze: DataFrame, layout: Layout, run_time: Column | None = None) -> LayerRun:
    """Dedupe bronze, run the silver gate, then upsert into silver on (date, location).

    The deduplicated rows are checkpointed once, so the gate and the merge
    read the same rows without computing the dedupe twice.
    """
    spark = bronze.sparkSession
    ensure_checkpoint_dir(spark)
    rows = silver_rows(bronze).checkpoint(eager=True)
    run = LayerRun("silver", quality.collect_report(quality.silver_report(rows)))
    if not run.passed:
        raise RefreshFailed([run])
    stamped = rows.withColumn("updated_at", run_time if run_time is not None else F.current_timestamp())
    store.create_if_missing(spark, layout.silver, stamped.schema)
    merge.upsert(stamped, layout.silver)
    run.written = True
    run.row_count = _count(spark, layout.silver)
    return run


def refresh_gold(silver: DataFrame, layout: Layout) -> LayerRun:
    """Rebuild the monthly summary from silver and replace gold."""
    rows = store.replace(summary.monthly_summary(silver), layout.gold)
    return LayerRun("gold", [], True, rows)


def refresh_all(landing_root: str, known_locations: DataFrame, layout: Layout, run_time: Column | None = None) -> list[LayerRun]:
    """Landing to gold in one call; the first failed gate raises and stops every later write."""
    spark = known_locations.sparkSession
    stamp = run_time if run_time is not None else F.current_timestamp()
    landed = landing.scan_arrivals(spark, landing_root, stamp)
    bronze = refresh_bronze(landed, known_locations, layout)
    try:
        silver = refresh_silver(spark.read.parquet(layout.bronze), layout, stamp)
    except RefreshFailed as failed:
        raise RefreshFailed([bronze, *failed.runs]) from None
    return [bronze, silver, refresh_gold(store.read(spark, layout.silver), layout)]
