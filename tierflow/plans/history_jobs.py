"""Jobs over the history of posts: every version of the current-state table, and the edits it never took over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.operators.index import dense_index
from tierflow.operators.merge import metrics_differ
from tierflow.operators.replay import UNCHANGED, in_stretches, running_max
from tierflow.plans.bronze import bronze_from_tables
from tierflow.plans.silver import replay_silver
from tierflow.schemas import DELETE, INSERT, KEY, LANDING_COLUMNS, METRIC_COLUMNS, UPDATE_PREIMAGE
from tierflow.session import written
from tierflow.sources.tables import read_table

EDITED = ("title", "flair", "selftext")


def post_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each post with the period in which it was current.

    A version ends when the post's next change is committed, deletions included. Periods are worked out on
    post, commit and time alone; the versions' columns are joined to them."""
    changes = read_table(spark, base_dir, "state_changes").where(F.col(KEY).isNotNull() & (F.col("_change_type") != UPDATE_PREIMAGE))
    step = F.when(F.col("_change_type") == INSERT, 0).when(F.col("_change_type") == DELETE, 2).otherwise(1)
    changes = changes.withColumn("step", step)
    order = Window.partitionBy(KEY).orderBy("_commit_version", "step")
    periods = changes.select(
        KEY, "_commit_version", "step",
        F.count_if(F.col("step") != 2).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("version_no"),
        F.col("_commit_timestamp").alias("valid_from"), F.lead("_commit_timestamp").over(order).alias("valid_to"), F.lead("step").over(order).isNull().alias("is_current"),
    ).where("step <> 2")
    return changes.join(periods, [KEY, "_commit_version", "step"]).select(*LANDING_COLUMNS, "version_no", "valid_from", "valid_to", "is_current")


def title_edit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edits of title, flair or text that the current-state table didn't take over, as the post's metrics stayed the same.

    Each observation is compared with the post's observation before it. Observations are numbered in
    one order of all posts, so that the one before is found by its number, however often a post was observed. An
    edit is left out if the table shows it anyway after the batch that brought it."""
    bronze = written(bronze_from_tables(spark, base_dir)[0], "bronze-rows")
    seen = bronze.where(F.col("extracted_time").isNotNull()).groupBy(*LANDING_COLUMNS).agg(F.min("batch_id").alias("batch_id"))
    order = [KEY, "extracted_time", *(c for c in LANDING_COLUMNS if c not in (KEY, "extracted_time"))]
    numbered = dense_index(seen, [F.col(c).asc_nulls_first() for c in order], name="place")
    now, before = numbered.alias("now"), numbered.withColumn("place", F.col("place") + 1).alias("before")
    pairs = now.join(before, (F.col("now.place") == F.col("before.place")) & (F.col(f"now.{KEY}") == F.col(f"before.{KEY}")))
    pairs = pairs.where(~metrics_differ("now", "before", METRIC_COLUMNS))
    edits = F.array(*(F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.struct(F.lit(c).alias("field"), F.col(f"before.{c}").alias("old_value"), F.col(f"now.{c}").alias("new_value"))) for c in EDITED))
    found = pairs.select(f"now.{KEY}", "now.extracted_time", "now.batch_id", F.explode(F.array_compact(edits)).alias("edit")).select(KEY, "extracted_time", "edit.*", "batch_id")

    # Every batch that observed a post has a row here: applied itself, or after an applied one.
    merged = written(replay_silver(bronze).where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("k"), F.col("batch_id").alias("b"), *EDITED, "_outcome"), "merged-posts")
    places = merged.select("k", "b", F.when(F.col("_outcome") != UNCHANGED, F.col("b")).alias("applied"))
    held = running_max(in_stretches(places), F.col("applied"), "held").select("k", "b", "held")
    shown = held.join(merged.select("k", F.col("b").alias("held"), F.create_map(*(x for c in EDITED for x in (F.lit(c), F.col(c)))).alias("shown")), ["k", "held"])
    compared = found.join(shown, (F.col(KEY) == F.col("k")) & (F.col("batch_id") == F.col("b")))
    return compared.where(~F.col("new_value").eqNullSafe(F.col("shown")[F.col("field")])).select(KEY, "extracted_time", "field", "old_value", "new_value", "batch_id")
