"""Reports over the landing observations and the file manifest: how posts
evolve, when they are created and how long they stay visible, how files
arrive, and approximate author statistics.

"Valid observations" are snapshot rows with a post id that break no landing
row rule. Aggregates are chosen so that duplicates of an observation do not
change the answer, which saves a distinct pass over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.casts import hours_between, parse_utc_strict, seconds_between, utc_date, utc_hour
from tierflow.operators.dedup import newest_per_key
from tierflow.operators.quality import reasons
from tierflow.plans.bronze import read_suite
from tierflow.schemas import KEY
from tierflow.sources.landing import select_landing_files
from tierflow.sources.tables import read_table

LATE_AFTER_SECONDS = 3600


def valid_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows with a post id that break no landing row rule."""
    suite = read_suite(spark, base_dir)
    snaps = read_table(spark, base_dir, "post_snapshots").where(F.col(KEY).isNotNull())
    return snaps.where(reasons(suite) == F.lit(""))


def score_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post: observations, first and last sighting, and score growth."""
    obs = valid_observations(spark, base_dir)
    t = F.col("extracted_time")
    agg = obs.groupBy(KEY).agg(
        F.count_distinct(t).alias("observations"),
        # first sighting: earliest time, then the greater score (NULL below any value)
        F.min(F.when(t.isNotNull(), F.struct(t.alias("t"), F.col("score").isNull().alias("n"), (-F.col("score")).alias("s")))).alias("_first"),
        # last sighting: latest time, then the greater score / comments
        F.max(F.when(t.isNotNull(), F.struct(t.alias("t"), F.col("score").alias("s")))).alias("_last"),
        F.max(F.when(t.isNotNull(), F.struct(t.alias("t"), F.col("comments").alias("c")))).alias("_last_c"),
        F.max("score").alias("max_score"),
    )
    first_score = (-F.col("_first.s")).cast("int")
    last_score = F.col("_last.s")
    hours = hours_between(F.col("_last.t"), F.col("_first.t"))
    return agg.select(
        KEY,
        "observations",
        F.col("_first.t").alias("first_seen"),
        F.col("_last.t").alias("last_seen"),
        first_score.alias("first_score"),
        last_score.alias("last_score"),
        "max_score",
        F.col("_last_c.c").alias("last_comments"),
        F.when(hours != F.lit(0.0), (last_score - first_score) / hours).alias("score_per_hour"),
    )


def top_posts_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring posts created on each UTC day, by their latest
    valid observation. Per-day top-k is filtered before the shuffle."""
    obs = valid_observations(spark, base_dir).where(F.col("created_utc").isNotNull())
    # Only the reported columns travel; remaining ties go to the smallest title, then creation time.
    obs = obs.select(KEY, "extracted_time", "score", "title", "created_utc")
    latest = newest_per_key(obs, [KEY], newest_first=["extracted_time", "score"], tiebreak=["title", "created_utc"])
    dated = latest.select(KEY, "score", "title", utc_date(parse_utc_strict("created_utc")).alias("day"))
    order = Window.partitionBy("day").orderBy(F.col("score").desc_nulls_last(), F.col(KEY).asc())
    ranked = dated.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), KEY, "score", "title")


def posting_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts by UTC weekday (1 = Monday) and hour of creation."""
    obs = valid_observations(spark, base_dir).where(F.col("created_utc").isNotNull())
    latest = newest_per_key(obs.select(KEY, "extracted_time", "created_utc"), [KEY])
    created = parse_utc_strict("created_utc")
    return latest.groupBy(
        (F.weekday(utc_date(created)) + F.lit(1)).cast("int").alias("weekday"),
        utc_hour(created).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("posts"))


def post_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each post stays visible, and how soon after creation it is first seen."""
    snaps = read_table(spark, base_dir, "post_snapshots").where(F.col(KEY).isNotNull())
    created = parse_utc_strict("created_utc")
    agg = snaps.groupBy(KEY).agg(
        F.count_distinct("source_file").alias("files"),
        F.min("extracted_time").alias("first_seen"),
        F.max("extracted_time").alias("last_seen"),
        F.max(F.when(created.isNotNull(), F.struct(F.col("extracted_time").alias("t"), created.alias("c")))).alias("_created"),
    )
    return agg.select(
        KEY,
        "files",
        "first_seen",
        "last_seen",
        hours_between("last_seen", "first_seen").alias("visible_hours"),
        hours_between(F.col("first_seen"), F.col("_created.c")).alias("created_to_first_seen_hours"),
    )


def file_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC scrape day: files, late files, worst lag and redeliveries."""
    files = select_landing_files(read_table(spark, base_dir, "snapshot_files")).where(F.col("scraped_at").isNotNull())
    first_arrival = F.min("arrived_at").over(Window.partitionBy("file_name"))
    lagged = files.select(
        utc_date("scraped_at").alias("day"),
        seconds_between("arrived_at", "scraped_at").alias("lag"),
        (F.col("arrived_at") > first_arrival).alias("redelivery"),
    )
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("lag") > F.lit(LATE_AFTER_SECONDS)).alias("late_files"),
        F.max("lag").cast("long").alias("max_lag_seconds"),
        F.count_if("redelivery").alias("redelivered"),
    )


def approx_distinct_authors_daily(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per UTC scrape day: an approximate distinct author count (HyperLogLog++)
    and the exact number of rows with an author."""
    snaps = read_table(spark, base_dir, "post_snapshots").where(F.col("author").isNotNull()).where(F.col("extracted_time").isNotNull())
    return snaps.groupBy(utc_date("extracted_time").alias("day")).agg(
        F.approx_count_distinct("author", rsd).alias("authors_approx"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_heavy_authors(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Authors holding at least ``share`` of landing observations with an author.

    Counting is one pass with map-side partial aggregation, so a prolific
    author is summed per partition before anything moves; the total is one
    number. The counts are exact, so they are within any approximation bound."""
    snaps = read_table(spark, base_dir, "post_snapshots").where(F.col("author").isNotNull())
    counts = snaps.groupBy("author").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") >= F.lit(share * total))
