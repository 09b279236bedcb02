"""Streams that keep commits apart, and snapshots that are read in scrape order."""

import os

from pyspark.sql import functions as F

from tierflow.schemas import CHANGE_SCHEMA
from tierflow.streaming.commits import append_commits, commit_stream, fan_out_commits


def change_rows(spark, rows):
    """Change rows with the given columns, all others NULL."""
    given = spark.createDataFrame(rows, "post_id string, author string, flair string, _change_type string, _commit_version long")
    return given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA))


def test_commits_without_rows_leave_no_folder(spark, tmp_path):
    feed = str(tmp_path / "feed")
    rows = [("a", "ann", None, "insert", 0), ("b", "ann", None, "insert", 0), ("a", None, None, "update_postimage", 3)]
    change_rows(spark, rows).repartition(3).write.parquet(feed)

    tables = fan_out_commits(commit_stream(spark, feed), str(tmp_path / "gold"))
    assert {name: table.committed_ids() for name, table in tables.items()} == {
        "fact_posts": [0, 3], "dim_authors": [0], "dim_flairs": [], "dim_domains": [],
    }
    assert tables["fact_posts"].read().count() == 3 and tables["dim_authors"].read().count() == 1

    kept = append_commits(commit_stream(spark, feed), str(tmp_path / "kept"))
    assert kept.committed_ids() == [0, 3]
    append_commits(commit_stream(spark, feed), str(tmp_path / "kept"))  # nothing new
    assert kept.read().count() == 3
