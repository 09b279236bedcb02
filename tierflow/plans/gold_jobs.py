"""Jobs over the change feed: the gold star schema, reading the feed back as
current state or as of a version, and reports on the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.classify import classify_format
from tierflow.operators.merge import current_from_changes, latest_change_per_key, state_as_of
from tierflow.operators.star import (
    dimension_key_rows,
    dimension_members,
    dimension_members_per_commit,
    fact_from_changes,
    fact_projection,
)
from tierflow.schemas import CHANGE_COLUMNS, KEY
from tierflow.session import new_work_dir
from tierflow.sources.tables import read_table
from tierflow.streaming.commits import append_commits, commit_stream, fan_out_commits


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_changes").select(*CHANGE_COLUMNS)


def gold_star_schema_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after applying every commit of the change feed."""
    return fact_from_changes(_changes(spark, base_dir))


def current_facts(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """Fact rows of non-NULL posts (optionally only some fact columns)."""
    return fact_from_changes(_changes(spark, base_dir), columns=columns).where(F.col(KEY).isNotNull())


def gold_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author, flair and domain members with the last commit time naming them."""
    return dimension_members(_changes(spark, base_dir))


def fact_posts_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows per format with score and comment totals."""
    fact = fact_from_changes(_changes(spark, base_dir), columns=[KEY, "format", "score", "comments"])
    return fact.groupBy("format").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("score").cast("long").alias("total_score"),
        F.sum("comments").cast("long").alias("total_comments"),
        F.count_if(F.col(KEY).isNull()).alias("null_key_rows"),
    )


def classify_format_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change row's post classified as text, video or Others."""
    return _changes(spark, base_dir).select(KEY, "_commit_version", "_change_type", classify_format().alias("format"))


def fact_projection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows shaped into the 14 fact columns."""
    return fact_projection(_changes(spark, base_dir))


def filter_null_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension, the change rows whose dimension value is set."""
    return dimension_key_rows(_changes(spark, base_dir))


def distinct_members_per_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL author, flair and domain values of each commit."""
    return dimension_members_per_commit(_changes(spark, base_dir))


def foreach_batch_fanout_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the change feed into the four gold targets, a folder per commit, and count
    the rows that each target received from each commit."""
    tables = fan_out_commits(commit_stream(spark, f"{base_dir}/state_changes.parquet"), new_work_dir(spark, "fan-out"))
    counts = [
        table.read().groupBy("commit_version").agg(F.count(F.lit(1)).alias("rows")).select("commit_version", F.lit(name).alias("target"), "rows")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def latest_change_per_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each commit reduced to one change row per post."""
    return latest_change_per_key(_changes(spark, base_dir))


def current_from_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of the keyed table rebuilt from its change feed."""
    return current_from_changes(_changes(spark, base_dir))


def median_version(changes: DataFrame) -> int:
    """The lower median of the distinct commit versions (a single number)."""
    versions = changes.select("_commit_version").distinct()
    row = versions.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _commit_version)").alias("v")).first()
    return int(row["v"])


def state_as_of_version(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    """The keyed table as of a commit version (default: the median version)."""
    changes = _changes(spark, base_dir)
    v = median_version(changes) if version is None else version
    return state_as_of(changes, v)


def silver_gold_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts whose fact row differs from the keyed table's current row."""
    changes = _changes(spark, base_dir)
    state = current_from_changes(changes).where(F.col(KEY).isNotNull()).select(
        KEY, F.col("extracted_time").alias("silver_extracted_time"), F.col("score").alias("silver_score"), F.lit(True).alias("_in_silver")
    )
    fact = fact_from_changes(changes, columns=[KEY, "extracted_time", "score"]).where(F.col(KEY).isNotNull()).select(
        KEY, F.col("extracted_time").alias("gold_extracted_time"), F.col("score").alias("gold_score")
    )
    joined = fact.join(state, KEY, "left")
    differs = (
        F.col("_in_silver").isNull()
        | ~F.col("silver_extracted_time").eqNullSafe(F.col("gold_extracted_time"))
        | ~F.col("silver_score").eqNullSafe(F.col("gold_score"))
    )
    return joined.where(differs).select(KEY, "silver_extracted_time", "gold_extracted_time", "silver_score", "gold_score")


def author_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author of the fact table: posts, totals, mean ratio and last seen."""
    changes = _changes(spark, base_dir)
    fact = fact_from_changes(changes, columns=[KEY, "author", "score", "comments", "upvote_ratio"]).where(F.col(KEY).isNotNull()).where(
        F.col("author").isNotNull()
    )
    per_author = fact.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("score").cast("long").alias("total_score"),
        F.sum("comments").cast("long").alias("total_comments"),
        F.avg(F.when(~F.isnan("upvote_ratio"), F.col("upvote_ratio"))).alias("avg_upvote_ratio"),
    )
    authors = dimension_members(changes, ["author"]).select(F.col("member").alias("author"), F.col("update_time").alias("last_seen"))
    return per_author.join(authors, "author", "left")


def flair_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flair and format: current posts, totals and mean score."""
    fact = current_facts(spark, base_dir, [KEY, "flair", "format", "score", "comments"])
    return fact.groupBy("flair", "format").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("score").cast("long").alias("total_score"),
        F.sum("comments").cast("long").alias("total_comments"),
        F.avg("score").alias("avg_score"),
    )


def dense_rank_desc(df: DataFrame, value: str, rank_name: str = "rank") -> DataFrame:
    """Dense rank of ``value``, largest first, without a global window over all
    rows: the distinct values are ranked (a small table) and joined back."""
    values = df.select(value).distinct()
    ranked = values.withColumn(rank_name, F.dense_rank().over(Window.orderBy(F.col(value).desc())).cast("int"))
    return df.join(ranked, value)


def domain_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each domain's share of current posts, ranked by posts."""
    fact = current_facts(spark, base_dir, [KEY, "domain"])
    per_domain = fact.groupBy("domain").agg(F.count(F.lit(1)).alias("posts"))
    total = fact.count()
    shared = per_domain.withColumn("share", F.col("posts") / F.lit(float(total)) if total else F.lit(None).cast("double"))
    return dense_rank_desc(shared, "posts").select("domain", "posts", "share", "rank")


def score_quantiles_by_format(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of current scores per format."""
    fact = current_facts(spark, base_dir, [KEY, "format", "score"]).where(F.col("score").isNotNull())
    return fact.groupBy("format").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"),
    ).select("format", "posts", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def skip_empty_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the change feed into a table with a folder per commit. Returned per commit
    version from 0 to the highest: its change rows, and whether it has a folder."""
    changes = _changes(spark, base_dir)
    top = changes.agg(F.max("_commit_version")).first()[0]
    if top is None:
        return spark.createDataFrame([], "commit_version bigint, rows bigint, written boolean")
    table = append_commits(commit_stream(spark, f"{base_dir}/state_changes.parquet"), new_work_dir(spark, "commits"))
    folders = spark.createDataFrame([(i, True) for i in table.committed_ids()], "commit_version bigint, written boolean")
    versions = spark.range(0, int(top) + 1).select(F.col("id").alias("commit_version"))
    counts = changes.groupBy(F.col("_commit_version").alias("commit_version")).agg(F.count(F.lit(1)).alias("rows"))
    found = versions.join(counts, "commit_version", "left").join(folders, "commit_version", "left")
    return found.select("commit_version", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.coalesce("written", F.lit(False)).alias("written"))
