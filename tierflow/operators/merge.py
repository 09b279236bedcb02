"""Keyed merges and the change rows they produce.

Two merge rules:

* **merge if changed** - a source key absent from the target is inserted; a
  present one replaces the target row whole only when one of the compared
  metrics differs. A comparison with NULL is not a difference (``!=`` in SQL).
* **upsert** - every source key replaces its target row or is inserted.

A merge is a join of the (deduplicated) source to the target's keys; the new
table is the target minus replaced keys (an anti join) plus the applied rows.

Replaying many batches in order is a per-key fold, because whether a row
replaces the held one depends on the held row, not on the previous row. The
replay therefore never runs batches one after another: every key's batch
sequence is reduced in parallel (see ``replay_merge_if_changed``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.dedup import newest_per_key
from tierflow.operators.replay import UNCHANGED, UPDATE, in_stretches, merge_outcomes, with_previous
from tierflow.schemas import (
    CHANGE_COLUMNS,
    DELETE,
    INSERT,
    METRIC_COLUMNS,
    SILVER_COLUMNS,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
)
from tierflow.session import written


def metrics_differ(left: str, right: str, compare: Sequence[str] = METRIC_COLUMNS) -> Column:
    """True when any compared column differs between the two sides; a NULL on
    either side is no difference, so the result is never NULL."""
    out = F.lit(False)
    for c in compare:
        out = out | F.coalesce(F.col(f"{left}.{c}") != F.col(f"{right}.{c}"), F.lit(False))
    return out


# ---------------------------------------------------------------------------
# One merge of a source into a target


def merge_plan(target: DataFrame, source: DataFrame, key: str, compare: Sequence[str] | None) -> DataFrame:
    """Source rows with ``_matched`` and ``_apply`` flags. ``compare=None``
    applies every matched row (upsert). A key held by several target rows is
    one match; it differs when any of them differs."""
    cols = list(compare or [])
    tkeys = target.where(F.col(key).isNotNull()).select(F.col(key).alias("_tk"), *[F.col(c).alias(f"_t_{c}") for c in cols]).dropDuplicates()
    probe = source.select(F.col(key).alias("_sk"), *[F.col(c).alias(f"_s_{c}") for c in cols])
    differ = F.lit(False)
    for c in cols:
        differ = differ | F.coalesce(F.col(f"_s_{c}") != F.col(f"_t_{c}"), F.lit(False))
    matches = probe.join(tkeys, F.col("_sk") == F.col("_tk")).groupBy(F.col("_sk").alias("_mk")).agg(F.bool_or(differ).alias("_differ"))
    s = source.alias("s").join(matches, F.col(f"s.{key}") == F.col("_mk"), "left")
    matched = F.col("_mk").isNotNull()
    apply = F.lit(True) if compare is None else (~matched | F.coalesce(F.col("_differ"), F.lit(False)))
    return s.select(*[F.col(f"s.{c}") for c in source.columns], matched.alias("_matched"), apply.alias("_apply"))


def apply_merge(target: DataFrame, source: DataFrame, key: str, compare: Sequence[str] | None = METRIC_COLUMNS) -> DataFrame:
    """The merged table: target rows whose key was not replaced, plus the
    applied source rows. Target rows with a NULL key are kept as they are."""
    plan = merge_plan(target, source, key, compare)
    applied = plan.where("_apply").select(*source.columns)
    kept = target.join(applied.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.select(*target.columns).unionByName(applied.select(*target.columns))


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    key: str,
    compare: Sequence[str] | None = METRIC_COLUMNS,
    version: int = 1,
    commit_time: Column | None = None,
) -> DataFrame:
    """The change rows of one merge: ``insert`` per new key, and per replaced
    key an ``update_preimage`` (old row) and ``update_postimage`` (new row)."""
    stamp = commit_time if commit_time is not None else F.current_timestamp()
    plan = merge_plan(target, source, key, compare)
    cols = list(target.columns)
    inserts = plan.where("_apply AND NOT _matched").select(*cols).withColumn("_change_type", F.lit(INSERT))
    posts = plan.where("_apply AND _matched").select(*cols)
    pres = target.join(posts.select(key), key, "left_semi").select(*cols).withColumn("_change_type", F.lit(UPDATE_PREIMAGE))
    posts = posts.withColumn("_change_type", F.lit(UPDATE_POSTIMAGE))
    return (
        inserts.unionByName(pres)
        .unionByName(posts)
        .withColumn("_commit_version", F.lit(version).cast("long"))
        .withColumn("_commit_timestamp", stamp.cast("timestamp"))
    )


# ---------------------------------------------------------------------------
# Replaying many batches


def replay_outcomes(
    winners: DataFrame,
    key: str,
    batch_col: str,
    compare: Sequence[str] = METRIC_COLUMNS,
) -> DataFrame:
    """``winners`` (one row per key and batch) with ``_outcome``: what merging
    the batches in ``batch_col`` order does with each row, starting from an
    empty table - ``insert``, ``update`` or ``unchanged``. NULL keys insert.

    Outcomes are decided on key, batch and metrics alone; whole rows are written once and
    joined to them."""
    winners = written(winners, "winners")
    keyed = winners.where(F.col(key).isNotNull())
    narrow = keyed.select(F.col(key).alias("k"), F.col(batch_col).cast("long").alias("b"), *(F.col(c).alias(f"m{i}") for i, c in enumerate(compare)))
    decided = merge_outcomes(narrow, len(compare)).withColumnRenamed("o", "_outcome")
    out = keyed.join(decided, (F.col(key) == F.col("k")) & (F.col(batch_col).cast("long") == F.col("b"))).drop("k", "b")
    return out.unionByName(winners.where(F.col(key).isNull()).withColumn("_outcome", F.lit(INSERT)))


EXISTING = "existing"


def replay_merge_if_changed(
    rows: DataFrame,
    key: str,
    batch_col: str,
    compare: Sequence[str] = METRIC_COLUMNS,
    newest_first: Sequence[str] = ("extracted_time",),
    tiebreak: Sequence[str] | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Per-batch winners of ``rows`` (newest row per key within each batch)
    with their ``_outcome`` when the batches are merged in order.

    ``existing`` is the table's current rows for (at least) the keys in
    ``rows``; they are the held rows the first batch is compared with, and come
    back with outcome ``existing``. Without it the table starts empty."""
    winners = newest_per_key(rows, [key, batch_col], newest_first=newest_first, tiebreak=tiebreak)
    winners = winners.withColumn(batch_col, F.col(batch_col).cast("long"))
    if existing is None:
        return replay_outcomes(winners, key, batch_col, compare)
    held = existing.where(F.col(key).isNotNull()).select(*[c for c in winners.columns if c != batch_col]).withColumn(
        batch_col, F.lit(-1).cast("long")
    )
    both = winners.withColumn("_existing", F.lit(False)).unionByName(held.withColumn("_existing", F.lit(True)))
    out = replay_outcomes(both, key, batch_col, compare)
    return out.withColumn("_outcome", F.when(F.col("_existing"), F.lit(EXISTING)).otherwise(F.col("_outcome"))).drop("_existing")


def replay_changes(replayed: DataFrame, key: str, batch_col: str, columns: Sequence[str], commit_time: Column) -> DataFrame:
    """Change rows of a replay: per batch, an ``insert`` row per inserted key and
    a pre/post-image pair per replaced key; ``_commit_version`` is the batch.
    Rows held before the replay (outcome ``existing``) only serve as pre-images.
    The pre-image is the key's previous applied row: its batch is found on narrow rows, then the row is joined."""
    cols = list(columns)
    applied = written(replayed.where(F.col("_outcome") != F.lit(UNCHANGED)).select(*cols, F.col(batch_col).cast("long").alias(batch_col), "_outcome"), "applied")
    image = F.struct(*[F.col(c) for c in cols])
    places = applied.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(batch_col).alias("b"))
    before = with_previous(in_stretches(places), F.col("b"), "before").where("before IS NOT NULL").select("k", "b", "before")
    pairs = before.join(applied.select(F.col(key).alias("k"), F.col(batch_col).alias("before"), image.alias("_prev")), ["k", "before"]).drop("before")
    with_prev = applied.join(pairs, (F.col(key) == F.col("k")) & (F.col(batch_col) == F.col("b")), "left").drop("k", "b")
    new_rows = with_prev.where(F.col("_outcome") != F.lit(EXISTING))
    post = F.struct(image.alias("r"), F.when(F.col("_outcome") == F.lit(INSERT), F.lit(INSERT)).otherwise(F.lit(UPDATE_POSTIMAGE)).alias("t"))
    pre = F.when(F.col("_outcome") == F.lit(UPDATE), F.struct(F.col("_prev").alias("r"), F.lit(UPDATE_PREIMAGE).alias("t")))
    emitted = new_rows.select(F.col(batch_col), F.explode(F.array_compact(F.array(post, pre))).alias("_c"))
    return emitted.select(
        *[F.col(f"_c.r.{c}").alias(c) for c in cols],
        F.col("_c.t").alias("_change_type"),
        F.col(batch_col).cast("long").alias("_commit_version"),
        commit_time.cast("timestamp").alias("_commit_timestamp"),
    )


def replay_final(replayed: DataFrame, key: str, batch_col: str) -> DataFrame:
    """The table after the last batch: each key's last applied row (one
    aggregate); NULL-key inserts are all kept."""
    applied = replayed.where(F.col("_outcome") != F.lit(UNCHANGED))
    keyed = newest_per_key(applied.where(F.col(key).isNotNull()), [key], newest_first=[batch_col], tiebreak=[])
    return keyed.unionByName(applied.where(F.col(key).isNull()))


# ---------------------------------------------------------------------------
# Reading a change feed back


def current_from_changes(changes: DataFrame, key: str = "post_id", columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """The keyed table rebuilt from its change rows: pre-images ignored; per key
    the row of the highest commit version; a key whose row is a delete is
    absent; rows with a NULL key are each kept."""
    images = changes.where(F.col("_change_type") != F.lit(UPDATE_PREIMAGE))
    keyed = images.where(F.col(key).isNotNull())
    latest = newest_per_key(
        keyed,
        [key],
        newest_first=["_commit_version"],
        preferred=[F.col("_change_type") == F.lit(UPDATE_POSTIMAGE)],
    )
    alive = latest.where(F.col("_change_type") != F.lit(DELETE))
    return alive.select(*columns).unionByName(images.where(F.col(key).isNull()).select(*columns))


def state_as_of(changes: DataFrame, version: int, key: str = "post_id", columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """The keyed table as of commit ``version`` (time travel over the feed)."""
    upto = changes.where(F.col("_commit_version") <= F.lit(version))
    return current_from_changes(upto, key, columns).withColumn("as_of_version", F.lit(version).cast("long"))


def latest_change_per_key(changes: DataFrame, key: str = "post_id") -> DataFrame:
    """Each commit reduced to one change row per key (NULL key one group): the
    newest ``extracted_time``; ties to the post-image, then the smallest row.
    Works on any subset of the change columns that keeps these."""
    cols = [c for c in CHANGE_COLUMNS if c in changes.columns]
    return newest_per_key(
        changes.select(*cols),
        ["_commit_version", key],
        newest_first=["extracted_time"],
        preferred=[F.col("_change_type") == F.lit(UPDATE_POSTIMAGE)],
    ).select(*cols)
