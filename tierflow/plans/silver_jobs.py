"""Jobs over the silver stage: the replayed current state, its change feed,
merge outcomes, single merges into an existing state table, and reports on
the current posts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.dedup import newest_per_key
from tierflow.operators.merge import UNCHANGED, apply_merge, merge_changes
from tierflow.plans.bronze import run_time_col
from tierflow.plans.silver import cast_landing, format_counts, outcome_counts, silver_changes, silver_final, silver_from_tables
from tierflow.schemas import KEY, LANDING_COLUMNS, METRIC_COLUMNS, SILVER_COLUMNS
from tierflow.sources.landing import plan_micro_batches
from tierflow.sources.tables import read_table

SNAPSHOT_COLUMNS = LANDING_COLUMNS + ["source_file"]


def silver_upsert_batch(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Final silver table after merging every bronze batch in order."""
    return silver_final(silver_from_tables(spark, base_dir, run_time)).where(F.col(KEY).isNotNull())


def silver_change_feed(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Change rows of every silver merge, one commit per landing batch."""
    return silver_changes(silver_from_tables(spark, base_dir, run_time), run_time)


def merge_outcome_counts(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Per landing batch: posts inserted, updated and left unchanged by the merge."""
    replayed = silver_from_tables(spark, base_dir, run_time)
    batches = plan_micro_batches(read_table(spark, base_dir, "snapshot_files")).select("batch_id").distinct()
    return outcome_counts(replayed, batches)


def late_file_overwrites(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Posts whose final silver row is older than a row it held after an earlier
    batch: a late file's older observation replaced a newer one."""
    applied = silver_from_tables(spark, base_dir, run_time).where(F.col("_outcome") != F.lit(UNCHANGED)).where(F.col(KEY).isNotNull())
    per_post = applied.groupBy(KEY).agg(
        F.max_by("extracted_time", "batch_id").alias("final_extracted_time"),
        F.max("extracted_time").alias("max_held_extracted_time"),
    )
    return per_post.where(F.col("final_extracted_time") < F.col("max_held_extracted_time"))


def posts_by_format(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """How many posts there are now in each format, and their total score."""
    return format_counts(silver_upsert_batch(spark, base_dir, run_time))


def _snapshot_source(spark: SparkSession, base_dir: str, run_time: datetime | None) -> DataFrame:
    """All snapshot rows as one merge source: newest row per post, typed."""
    snaps = read_table(spark, base_dir, "post_snapshots").where(F.col(KEY).isNotNull())
    newest = newest_per_key(snaps, [KEY], tiebreak=SNAPSHOT_COLUMNS)
    stamp = run_time_col(run_time)
    return cast_landing(newest).withColumn("load_time", stamp).withColumn("update_time", stamp).select(*SILVER_COLUMNS)


def merge_if_changed(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The state table after merging all snapshot rows into it as one batch,
    replacing only posts whose metrics changed."""
    target = read_table(spark, base_dir, "post_state").select(*SILVER_COLUMNS)
    return apply_merge(target, _snapshot_source(spark, base_dir, run_time), KEY, METRIC_COLUMNS)


def merge_upsert(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The state table after unconditionally upserting every post's newest row."""
    target = read_table(spark, base_dir, "post_state").select(*SILVER_COLUMNS)
    return apply_merge(target, _snapshot_source(spark, base_dir, run_time), KEY, None)


def change_capture(spark: SparkSession, base_dir: str, run_time: datetime | None = None, version: int = 1) -> DataFrame:
    """The change rows of the merge-if-changed of all snapshot rows."""
    target = read_table(spark, base_dir, "post_state").select(*SILVER_COLUMNS)
    return merge_changes(target, _snapshot_source(spark, base_dir, run_time), KEY, METRIC_COLUMNS, version, run_time_col(run_time))
