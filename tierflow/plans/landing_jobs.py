"""Jobs over the landing data: file selection and batching, rule evaluation,
routing and quarantine, and row-level casts and serialisation.

Every job takes the session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.casts import cast_flag_lenient, parse_utc_strict
from tierflow.operators.dedup import newest_per_key
from tierflow.operators.index import dense_index
from tierflow.operators.quality import (
    TABLE_LEVEL_REASON,
    reason_count,
    reasons,
    split_by_ids,
    validation_report,
    violations_table,
    with_rule_flags,
)
from tierflow.plans.bronze import (
    QUARANTINE_TABLE,
    bronze_from_tables,
    read_landing,
    read_suite,
    resolve_suite,
    route_batches,
    run_time_col,
)
from tierflow.schemas import LANDING_COLUMNS, QUARANTINE_SCHEMA
from tierflow.session import new_work_dir
from tierflow.sources.landing import batch_header_status, header_check, plan_micro_batches, select_landing_files
from tierflow.sources.tables import read_table
from tierflow.streaming.log_table import LoggedTable

SNAPSHOT_COLUMNS = LANDING_COLUMNS + ["source_file"]


def landing_file_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files a snapshot reader picks up under the nested landing folders."""
    return select_landing_files(read_table(spark, base_dir, "snapshot_files")).select("path", "file_name", "arrived_at")


def micro_batch_plan(spark: SparkSession, base_dir: str, files_per_batch: int = 10) -> DataFrame:
    """Each picked file's micro-batch: ten files per batch in arrival order."""
    plan = plan_micro_batches(read_table(spark, base_dir, "snapshot_files"), files_per_batch)
    return plan.select("path", "batch_id", F.col("files_before").cast("long"))


def header_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each landing file's header names exactly the landing columns."""
    return header_check(read_table(spark, base_dir, "snapshot_files"))


def audit_stamp(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Landing rows stamped with one load time per batch (run time + batch seconds)."""
    rows = read_landing(spark, base_dir)
    stamp = F.timestamp_micros(F.unix_micros(run_time_col(run_time)) + F.col("batch_id") * 1_000_000)
    return rows.withColumn("load_time", stamp).select(*LANDING_COLUMNS, "load_time", "batch_id")


def rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot row with one never-NULL flag per landing row rule."""
    suite = read_suite(spark, base_dir)
    flagged = with_rule_flags(read_table(spark, base_dir, "post_snapshots"), suite)
    return flagged.select(
        "post_id", "source_file", "extracted_time",
        "fail_post_id", "fail_title", "fail_created_utc", "fail_is_video", "fail_is_self", "fail_upvote_ratio", "bad",
    )


def validation_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and row rule: rows breaking it and whether the batch passed."""
    report = validation_report(read_landing(spark, base_dir), read_suite(spark, base_dir))
    return report.select(
        F.col("batch_id").cast("long"), F.col("rule_no").cast("int"), "rule_label",
        F.col("failed_rows").cast("long"), "success", "batch_success",
    )


def route_valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each batch that break no landing row rule."""
    good, _ = route_batches(read_landing(spark, base_dir), read_suite(spark, base_dir))
    return good.select(*LANDING_COLUMNS, "batch_id")


def quarantine_rows(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """One quarantine record per row breaking landing row rules, appended to the quarantine table and read back from it."""
    _, quarantine = route_batches(read_landing(spark, base_dir), read_suite(spark, base_dir), run_time=run_time)
    table = LoggedTable(spark, f"{new_work_dir(spark, 'lake')}/{QUARANTINE_TABLE}", QUARANTINE_SCHEMA)
    table.write(quarantine, 0)
    return table.read().select(*QUARANTINE_SCHEMA.names)


def quarantine_batch_table_level(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Whole batches quarantined because a file's column set is wrong."""
    manifest = read_table(spark, base_dir, "snapshot_files")
    plan = plan_micro_batches(manifest)
    status = batch_header_status(manifest, plan=plan)
    _, quarantine = route_batches(read_landing(spark, base_dir, plan=plan), read_suite(spark, base_dir), status, run_time)
    return quarantine.where(F.col("violated_rules") == F.lit(TABLE_LEVEL_REASON))


def validate_fail_open(spark: SparkSession, base_dir: str, table_name: str = "posts_landing", on_missing_suite: str = "pass") -> DataFrame:
    """Batches of a table without a rule suite: loaded unchecked (policy ``pass``)."""
    suite = resolve_suite(read_table(spark, base_dir, "rule_suites"), table_name, on_missing_suite)
    good, _ = route_batches(read_landing(spark, base_dir), suite, table_name=table_name)
    return good.select(*LANDING_COLUMNS, "batch_id")


def quarantine_count_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, quarantined rows and rows with several reasons, per batch."""
    suite = read_suite(spark, base_dir)
    rows = read_landing(spark, base_dir).withColumn("_n", reason_count(suite))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_n") >= 1).alias("quarantined"),
        F.count_if(F.col("_n") >= 2).alias("multi_reason"),
    ).select(F.col("batch_id").cast("long"), "rows", "quarantined", "multi_reason")


def bronze_ingest_batch(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Bronze rows of every landing batch (batch form of the bronze stage)."""
    good, _ = bronze_from_tables(spark, base_dir, run_time)
    return good


def row_id_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows with an id unique in the batch and stable across passes.

    The id is the row's position in a total order of its columns, so it is the
    same on every evaluation (identical rows are interchangeable)."""
    snaps = read_table(spark, base_dir, "post_snapshots")
    order = [F.col(c).asc_nulls_first() for c in ["source_file", "extracted_time", "post_id"] + [c for c in LANDING_COLUMNS if c not in ("post_id", "extracted_time")]]
    return dense_index(snaps, order, name="row_id").select(*SNAPSHOT_COLUMNS, "row_id")


def split_by_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows split by whether their id is in a table of (id, reason) pairs."""
    tagged = row_id_tag(spark, base_dir)
    ids = violations_table(tagged, read_suite(spark, base_dir), "row_id")
    inside, outside = split_by_ids(tagged, ids, "row_id")
    return inside.select("row_id", "post_id", F.lit("in").alias("side")).unionByName(
        outside.select("row_id", "post_id", F.lit("out").alias("side"))
    )


def row_to_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot row's 14 landing columns as a JSON object."""
    snaps = read_table(spark, base_dir, "post_snapshots")
    return snaps.select("source_file", F.to_json(F.struct(*[F.col(c) for c in LANDING_COLUMNS])).alias("raw_data"))


def cast_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing flag strings as booleans by the lenient rule."""
    snaps = read_table(spark, base_dir, "post_snapshots")
    return snaps.select("post_id", "source_file", "extracted_time", cast_flag_lenient("is_video").alias("is_video"), cast_flag_lenient("is_self").alias("is_self"))


def parse_created_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing creation times parsed strictly as UTC timestamps."""
    snaps = read_table(spark, base_dir, "post_snapshots")
    return snaps.select("post_id", "source_file", "extracted_time", F.col("created_utc").alias("raw"), parse_utc_strict("created_utc").alias("created_ts"))


def duplicate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows occurring more than once in the landing data, with their count.
    Grouping treats NULL as equal to NULL and NaN as equal to NaN."""
    snaps = read_table(spark, base_dir, "post_snapshots")
    counted = snaps.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select("post_id", "source_file", "extracted_time", "copies")


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest observation of each post within each snapshot file."""
    snaps = read_table(spark, base_dir, "post_snapshots")
    return newest_per_key(snaps, ["source_file", "post_id"], tiebreak=SNAPSHOT_COLUMNS).select(*SNAPSHOT_COLUMNS)


def quarantine_reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking rules per UTC scrape day and combination of reasons."""
    from tierflow.functions.casts import utc_date

    suite = read_suite(spark, base_dir)
    snaps = read_table(spark, base_dir, "post_snapshots").withColumn("violated_rules", reasons(suite))
    bad = snaps.where(F.col("violated_rules") != F.lit(""))
    return bad.groupBy(utc_date("extracted_time").alias("day"), "violated_rules").agg(F.count(F.lit(1)).alias("rows"))

