"""Star schema maintained from a keyed table's change rows: one fact table
keyed by post, and one dimension per natural value (author, flair, domain).

The fact of a key is the winner of the latest commit that touched it, where a
commit's winner is its change row with the newest ``extracted_time`` (any
change type; ties to the post-image). Fact upserts are unconditional, so a
late pre-image can win - the fact table then keeps a newer row than silver.
Dimension members are never removed; ``update_time`` is the last commit that
named them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.classify import classify_format
from tierflow.operators.dedup import newest_per_key
from tierflow.operators.merge import latest_change_per_key
from tierflow.schemas import DIMENSIONS, FACT_COLUMNS


def fact_projection(changes: DataFrame, update_time: Column | None = None, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Change rows shaped as fact rows: the format class added, flags,
    ``load_time`` and change columns dropped, ``update_time`` = the commit time."""
    stamp = update_time if update_time is not None else F.col("_commit_timestamp")
    return changes.withColumn("format", classify_format()).withColumn("update_time", stamp.cast("timestamp")).select(*columns)


# Columns the fact computation itself needs besides the ones asked for.
_FACT_ORDER_COLUMNS = ("extracted_time", "_change_type", "_commit_version", "_commit_timestamp", "is_self", "is_video")


def fact_from_changes(changes: DataFrame, key: str = "post_id", columns: Sequence[str] | None = None) -> DataFrame:
    """The final fact table after applying every commit in version order.

    Non-NULL keys: the winner of the highest commit holding the key. NULL-key
    winners (one per commit) are appended rather than matched.

    ``columns`` limits the output to some fact columns; only those (and the
    ones that decide the winners) are read, so reports skip large text. Rows
    equal in commit, key and change type are copies, so the choice of winner
    does not depend on the columns left out."""
    wanted = list(FACT_COLUMNS if columns is None else columns)
    if columns is not None:
        needed = {key, *_FACT_ORDER_COLUMNS, *[c for c in wanted if c not in ("format", "update_time")]}
        changes = changes.select(*[c for c in changes.columns if c in needed])
    winners = latest_change_per_key(changes, key)
    keyed = winners.where(F.col(key).isNotNull())
    final = newest_per_key(keyed, [key], newest_first=["_commit_version"], tiebreak=[])
    rows = final.unionByName(winners.where(F.col(key).isNull()))
    return fact_projection(rows, columns=wanted)


def dimension_members(changes: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Every distinct non-NULL value of each dimension column in the change rows
    (all change types), compared exactly, with the last commit time naming it."""
    parts = [
        changes.where(F.col(d).isNotNull())
        .groupBy(F.col(d).alias("member"))
        .agg(F.max("_commit_timestamp").alias("update_time"))
        .select(F.lit(d).alias("dimension"), "member", "update_time")
        for d in dimensions
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_members_per_commit(changes: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Distinct non-NULL members touched by each commit, per dimension."""
    parts = [
        changes.where(F.col(d).isNotNull())
        .select(F.col("_commit_version").alias("commit_version"), F.lit(d).alias("dimension"), F.col(d).alias("member"), F.col("_commit_timestamp").alias("update_time"))
        .groupBy("commit_version", "dimension", "member")
        .agg(F.max("update_time").alias("update_time"))
        for d in dimensions
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_key_rows(changes: DataFrame, dimensions: Sequence[str] = DIMENSIONS, key: str = "post_id") -> DataFrame:
    """Change rows kept for each dimension: those whose dimension value is set."""
    parts = [
        changes.where(F.col(d).isNotNull()).select(F.lit(d).alias("dimension"), F.col(d).alias("member"), "_commit_version", key)
        for d in dimensions
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
