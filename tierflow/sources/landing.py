"""The landing folder: which files a snapshot reader picks up, how they are cut
into micro-batches, and the rows each batch carries.

The manifest has one row per file found under the landing root (``path``,
``file_name``, ``scraped_at``, ``arrived_at``, ``header``, ``has_bom``). The
snapshot rows name their file in ``source_file``. A file delivered twice is
two manifest entries with the same name, and its rows are carried once per
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.index import dense_index
from tierflow.schemas import LANDING_COLUMNS

FILES_PER_BATCH = 10
SNAPSHOT_SUFFIX = ".csv"


def is_snapshot_name(name) -> F.Column:
    """A snapshot reader picks names ending in ``.csv`` (case matters) that are
    not hidden (``.``) or bookkeeping (``_``) files."""
    return name.endswith(SNAPSHOT_SUFFIX) & ~name.startswith(".") & ~name.startswith("_")


def select_landing_files(manifest: DataFrame) -> DataFrame:
    """Manifest entries a snapshot reader picks up, at any folder depth."""
    return manifest.where(is_snapshot_name(F.col("file_name")))


def plan_micro_batches(manifest: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Number the picked files in arrival order (then path) and cut them into
    batches of ``files_per_batch``: ``files_before`` is the file's rank from 0 and
    ``batch_id`` is ``files_before // files_per_batch``.

    The plan (one row per file) is checkpointed to the session's checkpoint
    folder: every job reading landing batches reuses one fixed numbering, and
    the plans built on it do not recompute the ranking."""
    from tierflow.session import checkpoint_root

    files = select_landing_files(manifest).select("path", "file_name", "arrived_at", "scraped_at", "header")
    ranked = dense_index(files, [F.col("arrived_at").asc_nulls_last(), F.col("path").asc()], name="files_before")
    planned = ranked.withColumn("batch_id", F.floor(F.col("files_before") / F.lit(files_per_batch)).cast("long"))
    checkpoint_root(manifest.sparkSession)
    return planned.checkpoint(eager=True)


def landing_batches(
    manifest: DataFrame,
    snapshots: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    keep: tuple[str, ...] = (),
    plan: DataFrame | None = None,
) -> DataFrame:
    """The landing rows of every micro-batch: each planned delivery joined to
    the snapshot rows of its file name. Output: the 14 landing columns,
    ``batch_id`` and any manifest columns named in ``keep``. Pass ``plan`` to
    reuse an already computed micro-batch plan."""
    plan = (plan if plan is not None else plan_micro_batches(manifest, files_per_batch)).select(
        F.col("file_name").alias("_delivery_name"), "batch_id", *keep
    )
    # A delivery is tiny next to its rows; the planner picks the join side by size.
    joined = snapshots.join(plan, snapshots["source_file"] == plan["_delivery_name"], "inner")
    return joined.select(*LANDING_COLUMNS, "batch_id", *keep)


def header_names(header_col: str = "header") -> F.Column:
    """Header field names, after removing a leading byte-order mark."""
    return F.split(F.regexp_replace(F.col(header_col), "^\ufeff", ""), ",")


def header_check(manifest: DataFrame, expected: list[str] | tuple[str, ...] = tuple(LANDING_COLUMNS)) -> DataFrame:
    """Per picked file: ``passes`` when its header names exactly the expected
    column set (any order, exact case), with the ``missing`` and ``extra``
    names, each sorted."""
    expected_arr = F.array(*[F.lit(c) for c in expected])
    names = header_names()
    files = select_landing_files(manifest)
    missing = F.array_sort(F.array_except(expected_arr, F.coalesce(names, F.array().cast("array<string>"))))
    extra = F.array_sort(F.array_except(F.coalesce(names, F.array().cast("array<string>")), expected_arr))
    return files.select(
        "path",
        (F.size(missing) == 0) & (F.size(extra) == 0) & F.col("header").isNotNull(),
        missing.alias("missing"),
        extra.alias("extra"),
    ).toDF("path", "passes", "missing", "extra")


def batch_header_status(manifest: DataFrame, files_per_batch: int = FILES_PER_BATCH, plan: DataFrame | None = None) -> DataFrame:
    """Per batch: ``columns_ok`` is false when any of its files has a header that
    does not name exactly the landing columns."""
    plan = plan if plan is not None else plan_micro_batches(manifest, files_per_batch)
    checks = header_check(plan).select("path", "passes")
    return plan.select("path", "batch_id").join(checks, "path").groupBy("batch_id").agg(
        F.bool_and("passes").alias("columns_ok"), F.count(F.lit(1)).alias("files")
    )
