"""A forecast of young posts' scores, learned from older posts.

A post's score a day after its creation is predicted from what was seen of it in its first six hours. Scores are
compared by their logarithm, as a few posts have very large ones. The regression is fitted and applied by Spark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.casts import hours_between, parse_utc_strict
from tierflow.operators.index import dense_index
from tierflow.plans.analytics import valid_observations
from tierflow.schemas import KEY
from tierflow.session import written

EARLY = timedelta(hours=6)
LATER = timedelta(hours=24)
LEARNING_SHARE = 0.8
FEATURES = ["early", "age", "growth", "talk"]


def _size(count: Column) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)).cast("double"))


def first_hours(observations: DataFrame) -> DataFrame:
    """Per post that has a creation time and an early score: both, the score a day later (NULL if none was seen), and the features: the
    early score, its age in hours, how it grew since the first sighting, and the comments."""
    seen = observations.where(F.col("score").isNotNull() & F.col("extracted_time").isNotNull())
    seen = seen.select(KEY, "score", "comments", F.col("extracted_time").alias("t"), parse_utc_strict("created_utc").alias("created"))
    created = seen.groupBy(KEY).agg(F.max("created").alias("created")).where("created IS NOT NULL")
    early, later = F.col("t") <= F.col("created") + F.lit(EARLY), F.col("t") >= F.col("created") + F.lit(LATER)
    posts = seen.drop("created").join(created, KEY).groupBy(KEY, "created").agg(
        F.min(F.when(early, F.struct("t", "score"))).alias("first"), F.max(F.when(early, F.struct("t", "score"))).alias("last"),
        F.max(F.when(early, F.col("comments"))).alias("comments"), F.min(F.when(later, F.struct("t", (-F.col("score")).alias("less")))).alias("later"),
    )
    return posts.where("last IS NOT NULL").select(
        KEY, "created", F.col("last.score").alias("early_score"), (-F.col("later.less")).cast("int").alias("actual_score"),
        _size(F.col("last.score")).alias("early"), F.greatest(hours_between(F.col("last.t"), F.col("created")), F.lit(0.0)).alias("age"),
        (_size(F.col("last.score")) - _size(F.col("first.score"))).alias("growth"), _size(F.coalesce("comments", F.lit(0))).alias("talk"),
    )


def score_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Young posts with their predicted score a day after creation, and the actual one where it was seen.

    Posts with both scores are ordered by creation; the first four fifths are learned from and the others, with those that have no
    later score yet, are predicted. Without posts to learn from, the early score is the prediction."""
    posts = written(first_hours(valid_observations(spark, base_dir)), "young-posts")
    complete = written(dense_index(posts.where("actual_score IS NOT NULL"), ["created", KEY], name="place"), "complete-posts")
    learning = complete.where(F.col("place") < int(complete.count() * LEARNING_SHARE))
    rest = posts.join(learning.select(KEY), KEY, "left_anti")
    if learning.isEmpty():
        return rest.select(KEY, "created", "early_score", "actual_score", F.col("early_score").cast("double").alias("predicted_score"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # What is learned is by how much the early score grows.
    grown = assemble.transform(learning.withColumn("grown", _size(F.col("actual_score")) - F.col("early")))
    model = LinearRegression(labelCol="grown", regParam=0.01).fit(grown)
    predicted = model.transform(assemble.transform(rest))
    return predicted.select(KEY, "created", "early_score", "actual_score", F.expm1(F.col("early") + F.col("prediction")).alias("predicted_score"))
