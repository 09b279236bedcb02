"""Distributed numbering and running totals equal their one-partition versions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierflow.functions.casts import epoch_to_utc_text
from tierflow.operators.dedup import newest_per_key
from tierflow.operators.index import dense_index, running_total
from tierflow.plans.flair_model import suggest, train
from tierflow.sources.landing import header_check, plan_micro_batches
from tierflow.sources.tables import read_table


@pytest.mark.parametrize("parts", [4, 8, 200])
def test_dense_index_is_row_number(spark, parts):
    # Columns outside the order and enough rows for range bounds to be sampled.
    df = spark.range(0, 100_000).select((F.col("id") * 7919 % 50_021).alias("k"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    got = dense_index(df, ["k", "id"], num_partitions=parts)
    want = df.withColumn("row_index", F.row_number().over(Window.orderBy("k", "id")) - 1)
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == 100_000


@pytest.mark.parametrize("parts", [4, 8, 200])
def test_running_total_matches_window(spark, parts):
    df = spark.range(0, 100_000).select(F.col("id").alias("b"), (F.col("id") % 13).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    got = running_total(df, ["b"], "v", num_partitions=parts)
    want = df.withColumn("running_total", F.sum("v").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_flair_without_a_shared_word_can_win(spark):
    # Made-up posts: one flair has a single short title, the other thousands of different words.
    wide = [(f"a{i}", " ".join(f"w{i}x{j}" for j in range(40)), "wide") for i in range(50)]
    flaired = spark.createDataFrame([*wide, ("b", "z", "short"), ("c", "z", "short")], "post_id string, title string, flair string")
    posts = spark.createDataFrame([("p", "w0x0 and nine more words that no flair has ever seen")], "post_id string, title string")
    assert [r["suggested_flair"] for r in suggest(posts, *train(flaired)).collect()] == ["short"]


def test_utc_text_in_hours_that_summer_time_skips(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(epoch_to_utc_text(F.lit(1772937000.0))).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_newest_per_key_hot_key(spark):
    # one key holds a third of the rows; the aggregate still picks its newest row
    hot = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("k"), F.col("id").cast("timestamp").alias("t"), F.col("id"))
    got = {r["k"]: r["id"] for r in newest_per_key(hot, ["k"], newest_first=["t"]).collect()}
    assert got["hot"] == 29997 and len(got) == 501


def test_micro_batches_of_ten(spark, sf01):
    plan = plan_micro_batches(read_table(spark, sf01, "snapshot_files"))
    sizes = [r["n"] for r in plan.groupBy("batch_id").count().withColumnRenamed("count", "n").orderBy("batch_id").collect()]
    assert all(n == 10 for n in sizes[:-1]) and 1 <= sizes[-1] <= 10
    ranks = sorted(r["files_before"] for r in plan.select("files_before").collect())
    assert ranks == list(range(len(ranks)))


def test_header_check_names(spark):
    manifest = spark.createDataFrame(
        [
            ("a/f1.csv", "f1.csv", "\ufeffpost_id,title,author,score,upvote_ratio,comments,flair,is_video,is_self,domain,url,created_utc,selftext,extracted_time"),
            ("a/f2.csv", "f2.csv", "post_id,title,author,score,upvote_ratio,num_comments,flair,is_video,is_self,domain,url,created_utc,selftext,extracted_time,thumbnail"),
            ("a/.f3.csv", ".f3.csv", "x"),
        ],
        "path string, file_name string, header string",
    )
    got = {r["path"]: (r["passes"], list(r["missing"]), list(r["extra"])) for r in header_check(manifest).collect()}
    assert got == {"a/f1.csv": (True, [], []), "a/f2.csv": (False, ["comments"], ["num_comments", "thumbnail"])}
