"""Silver stage logic: typed current state of posts with its change feed.

Bronze rows are cast (flags ``True``/``False`` to booleans, ``created_utc``
parsed strictly as UTC), reduced to the newest observation per post within
each batch, and merged batch after batch: a new post is inserted, a known one
is replaced whole only when score, comments or upvote ratio changed (NULL
never counts as a change). There is no recency test, so a late file's older
row can replace a newer one.

The batch replay computes the same result as running the merges one after
another, with every post's batch sequence reduced in parallel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.casts import cast_flag_strict, parse_utc_strict
from tierflow.operators.merge import replay_changes, replay_final, replay_merge_if_changed
from tierflow.plans.bronze import bronze_from_tables, run_time_col
from tierflow.schemas import KEY, LANDING_COLUMNS, METRIC_COLUMNS, SILVER_COLUMNS

SILVER_TABLE = "posts_silver"


def cast_landing(df: DataFrame) -> DataFrame:
    """Landing text columns to silver types (flags strict, date strict UTC)."""
    return df.withColumns({
        "is_video": cast_flag_strict("is_video"),
        "is_self": cast_flag_strict("is_self"),
        "created_utc": parse_utc_strict("created_utc"),
    })


def silver_input(bronze: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Bronze rows as silver-typed rows stamped with the merge time."""
    stamp = run_time_col(run_time)
    typed = cast_landing(bronze)
    return typed.withColumn("update_time", stamp).select(*SILVER_COLUMNS, "batch_id")


def replay_silver(bronze: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Per-batch winners of every post with the merge ``_outcome`` of each.

    Ties on ``extracted_time`` within a batch go to the smallest row comparing
    the landing columns left to right (NULLs first)."""
    rows = silver_input(bronze, run_time)
    return replay_merge_if_changed(rows, KEY, "batch_id", METRIC_COLUMNS, tiebreak=list(LANDING_COLUMNS))


def silver_changes(replayed: DataFrame, run_time: datetime | None = None) -> DataFrame:
    return replay_changes(replayed, KEY, "batch_id", SILVER_COLUMNS, run_time_col(run_time))


def silver_final(replayed: DataFrame) -> DataFrame:
    return replay_final(replayed, KEY, "batch_id").select(*SILVER_COLUMNS)


def silver_from_tables(spark, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    bronze, _ = bronze_from_tables(spark, base_dir, run_time)
    return replay_silver(bronze, run_time)


def outcome_counts(replayed: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Per batch: inserts, updates, unchanged and the table's row count after it.
    ``batch_ids`` lists every batch, so batches with no rows are reported too."""
    per_batch = replayed.groupBy("batch_id").agg(
        F.count_if(F.col("_outcome") == F.lit("insert")).alias("inserts"),
        F.count_if(F.col("_outcome") == F.lit("update")).alias("updates"),
        F.count_if(F.col("_outcome") == F.lit("unchanged")).alias("unchanged"),
    )
    from tierflow.operators.index import running_total

    full = batch_ids.select("batch_id").distinct().join(per_batch, "batch_id", "left").na.fill(0, ["inserts", "updates", "unchanged"])
    return running_total(full, ["batch_id"], "inserts", name="silver_rows").select(
        F.col("batch_id").cast("long"),
        F.col("inserts").cast("long"),
        F.col("updates").cast("long"),
        F.col("unchanged").cast("long"),
        F.col("silver_rows").cast("long"),
    )


def current_state_from_landing(rows: DataFrame, suite, run_time: datetime | None = None, batch_col: str = "batch_id") -> DataFrame:
    """Silver's final table from landing rows tagged with their batch: rows
    breaking any row rule dropped, then the ordered merge replay."""
    from tierflow.operators.quality import reasons

    good = rows.where(reasons(suite) == F.lit("")) if suite is not None else rows
    if batch_col != "batch_id":
        good = good.withColumnRenamed(batch_col, "batch_id")
    return silver_final(replay_silver(good.withColumn("load_time", run_time_col(run_time)), run_time))


def format_counts(current: DataFrame) -> DataFrame:
    """Posts and total score per format class of a current-state table."""
    from tierflow.functions.classify import classify_format

    return current.groupBy(classify_format().alias("format")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").cast("long").alias("total_score")
    )
