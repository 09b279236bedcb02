"""Bronze stage logic for one or many landing batches.

Given landing rows tagged with ``batch_id``:

1. Table level: a batch containing a file whose header does not name exactly
   the landing columns goes wholly to quarantine as ``Table-level Error``.
2. Row level: rows breaking no rule of the table's suite go to bronze; the
   others go to quarantine with their reasons in suite order.
3. No suite: with ``on_missing_suite="pass"`` the batch is loaded unchecked;
   with ``"raise"`` the job fails.

Everything is one pass of Column predicates over the rows; nothing is
collected and no row ids travel through the Spark driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.quality import (
    TABLE_LEVEL_REASON,
    Suite,
    SuiteNotFound,
    load_suite,
    reasons,
    suite_name_for,
)
from tierflow.schemas import BRONZE_COLUMNS, LANDING_COLUMNS
from tierflow.sources.landing import FILES_PER_BATCH, batch_header_status, landing_batches, plan_micro_batches
from tierflow.sources.tables import read_table

BRONZE_TABLE = "posts_bronze"
QUARANTINE_TABLE = "data_quality_quarantine"

# The clock of jobs over finished tables when none is given: a fixed instant keeps their
# outputs repeatable. The running stages use the current time.
DEFAULT_RUN_TIME = datetime(2026, 3, 1, 0, 0, 0, tzinfo=timezone.utc)


def run_time_col(run_time: datetime | None = None) -> Column:
    return F.lit(run_time or DEFAULT_RUN_TIME).cast("timestamp")


def read_landing(spark, base_dir: str, files_per_batch: int = FILES_PER_BATCH, plan: DataFrame | None = None) -> DataFrame:
    """Landing rows of every planned micro-batch, from the manifest and the snapshot rows."""
    manifest = read_table(spark, base_dir, "snapshot_files")
    return landing_batches(manifest, read_table(spark, base_dir, "post_snapshots"), files_per_batch, plan=plan)


def read_suite(spark, base_dir: str, table_name: str = BRONZE_TABLE) -> Suite:
    return load_suite(read_table(spark, base_dir, "rule_suites"), suite_name_for(table_name))


def resolve_suite(rule_suites: DataFrame, table_name: str, on_missing_suite: str = "pass") -> Suite | None:
    """The table's suite, or None when it has none and the policy is ``pass``."""
    try:
        return load_suite(rule_suites, suite_name_for(table_name))
    except SuiteNotFound:
        if on_missing_suite == "raise":
            raise
        return None


def route_batches(
    batches: DataFrame,
    suite: Suite | None,
    columns_ok: DataFrame | bool | None = None,
    run_time: datetime | None = None,
    table_name: str = BRONZE_TABLE,
) -> tuple[DataFrame, DataFrame]:
    """Split landing batches into (bronze rows, quarantine records).

    ``columns_ok`` is either one row per batch (``batch_id``, ``columns_ok``),
    joined by batch id, or one answer for all the rows (a single micro-batch).
    Bronze rows carry the landing columns, ``load_time`` and ``batch_id``."""
    stamp = run_time_col(run_time)
    rows = batches.withColumn("load_time", stamp)
    if isinstance(columns_ok, bool):
        table_ok = F.lit(columns_ok)
    elif columns_ok is not None:
        rows = rows.join(columns_ok.select("batch_id", "columns_ok"), "batch_id", "left")
        table_ok = F.coalesce(F.col("columns_ok"), F.lit(True))
    else:
        table_ok = F.lit(True)
    if suite is None:
        violated = F.lit("")
    else:
        violated = reasons(suite)
    tagged = rows.withColumn("violated_rules", F.when(table_ok, violated).otherwise(F.lit(TABLE_LEVEL_REASON)))
    good = tagged.where(F.col("violated_rules") == F.lit("")).select(*BRONZE_COLUMNS, "batch_id")
    bad = tagged.where(F.col("violated_rules") != F.lit(""))
    quarantine = bad.select(
        F.lit(table_name).alias("table_name"),
        F.col("batch_id").cast("string").alias("gx_batch_id"),
        "violated_rules",
        F.to_json(F.struct(*[F.col(c) for c in BRONZE_COLUMNS])).alias("raw_data"),
        stamp.alias("ingestion_time"),
    )
    return good, quarantine


def bronze_from_tables(spark, base_dir: str, run_time: datetime | None = None, table_level: bool = True) -> tuple[DataFrame, DataFrame]:
    """Bronze rows and quarantine records of every landing batch, in batch form."""
    manifest = read_table(spark, base_dir, "snapshot_files")
    plan = plan_micro_batches(manifest)
    batches = landing_batches(manifest, read_table(spark, base_dir, "post_snapshots"), plan=plan)
    suite = resolve_suite(read_table(spark, base_dir, "rule_suites"), BRONZE_TABLE)
    columns_ok = batch_header_status(manifest, plan=plan) if table_level else None
    return route_batches(batches, suite, columns_ok, run_time)


def landing_with_batch(spark, base_dir: str) -> DataFrame:
    return read_landing(spark, base_dir).select(*LANDING_COLUMNS, "batch_id")
