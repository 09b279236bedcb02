"""Streams over a change feed that keep its commits apart: many commits are handled per
micro-batch, and each target gets one folder for every commit that has rows for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.merge import latest_change_per_key
from tierflow.operators.star import dimension_members_per_commit, fact_projection
from tierflow.schemas import CHANGE_SCHEMA, DIMENSIONS, FACT_COLUMNS
from tierflow.streaming.runner import start_stage
from tierflow.streaming.stages import DIM_SCHEMA, FACT_SCHEMA
from tierflow.streaming.store import BatchFolderTable

COMMIT = "commit_version"


def commit_stream(spark: SparkSession, path: str) -> DataFrame:
    """The change rows stored as Parquet at ``path``, a folder or a file, all that are pending
    in one micro-batch."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A stream takes a plain path for a folder; a pattern, here with one choice, may match a file.
    return spark.readStream.schema(CHANGE_SCHEMA).option("maxFileAge", "36500d").parquet(f"{parent}/{{{name}}}")


def fan_out_commits(changes: DataFrame, root: str) -> dict[str, BatchFolderTable]:
    """Write the fact rows and the dimension members of every commit in the stream
    ``changes``, and return the tables by name. Each micro-batch is cached and read once for
    all of them."""
    spark = changes.sparkSession
    facts = BatchFolderTable(spark, f"{root}/fact_posts", FACT_SCHEMA, COMMIT)
    members = {d: BatchFolderTable(spark, f"{root}/dim_{d}s", DIM_SCHEMA, COMMIT) for d in DIMENSIONS}

    def write(batch: DataFrame, _: int) -> None:
        newest = latest_change_per_key(batch).withColumn(COMMIT, F.col("_commit_version"))
        facts.write_batches(fact_projection(newest, columns=[*FACT_COLUMNS, "_commit_version", COMMIT]))
        for d, table in members.items():
            table.write_batches(dimension_members_per_commit(batch, [d]))

    start_stage(changes, write, "fan_out_commits", f"{root}/_checkpoint")
    return {"fact_posts": facts} | {f"dim_{d}s": table for d, table in members.items()}


def append_commits(changes: DataFrame, root: str) -> BatchFolderTable:
    """Write the rows of every commit in the stream ``changes``; commits without rows leave no folder."""
    table = BatchFolderTable(changes.sparkSession, f"{root}/changes", CHANGE_SCHEMA, COMMIT)
    start_stage(changes, lambda batch, _: table.write_batches(batch.withColumn(COMMIT, F.col("_commit_version"))), "append_commits", f"{root}/_checkpoint")
    return table
