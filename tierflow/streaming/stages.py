"""The three medallion stages as streaming queries over plain file tables.

Tables under one store root, each with a log of its commits (``LoggedTable``)::

    bronze             landing rows that passed, with the number of their file batch
    quarantine         quarantined rows with reasons
    ingest_log         which files each batch held
    silver_changes     change rows; _commit_version = number of the file batch
    fact_posts         fact upserts
    dim_authors|dim_flairs|dim_domains
    _checkpoints/<stage>/            one checkpoint per stage

* **Bronze** takes headed CSV files, oldest first, and cuts them into batches of ten. It
  checks each batch's file headers and rows against the rule suite, and writes the rows of
  all batches of a trigger together: quarantine, then bronze. Batches are numbered
  on from the last trigger's; the ingest log keeps the next number.
* **Silver** follows bronze, casts, keeps the newest row per post and batch, and merges batch by
  batch onto the current state - read back from its own change rows for the keys at hand
  only - writing change rows.
* **Gold** follows the change rows from version 0, keeps per commit the newest
  row per post (pre-images included, ties to the post-image), upserts the
  fact table with each key's latest-commit winner and refreshes the author,
  flair and domain dimensions from the same cached batch.

Every write is one commit per trigger and skipped when already in the log, so a
stage restarted from its checkpoint - or re-running a trigger that failed
between two writes - adds no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators.dedup import newest_per_key
from tierflow.operators.merge import current_from_changes, latest_change_per_key, replay_changes, replay_merge_if_changed
from tierflow.operators.quality import STAGE_COLUMNS, Suite
from tierflow.plans.bronze import route_batches, run_time_col
from tierflow.plans.silver import silver_input
from tierflow.schemas import (
    BRONZE_SCHEMA,
    CHANGE_SCHEMA,
    DIMENSIONS,
    FACT_COLUMNS,
    KEY,
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    METRIC_COLUMNS,
    QUARANTINE_SCHEMA,
    SILVER_COLUMNS,
)
from tierflow.sources.landing import FILES_PER_BATCH
from tierflow.streaming.log_table import COMMIT, LoggedTable
from tierflow.streaming.runner import AVAILABLE_NOW, non_empty_batches, start_stage
from tierflow.streaming.store import ensure_folder

FACT_SCHEMA = T.StructType(
    [f for f in CHANGE_SCHEMA.fields if f.name in FACT_COLUMNS and f.name != "update_time"]
    + [T.StructField("format", T.StringType()), T.StructField("update_time", T.TimestampType()), T.StructField("_commit_version", T.LongType())]
)
INGEST_LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])
FILES_PER_TRIGGER = 5_000 * FILES_PER_BATCH
DIM_SCHEMA = T.StructType([T.StructField("member", T.StringType()), T.StructField("update_time", T.TimestampType())])

HEADER_READERS = 16  # header lines of large files read at once
LARGE_FILE = 16 << 20  # bytes from which on a file isn't read whole for its header line
TASK_BYTES = 128 << 20  # of files read by one task, about, where there are more than a few tasks per core

StepHook = Callable[[str, int], None]


@dataclass
class Store:
    """Table locations of one medallion deployment."""

    spark: SparkSession
    root: str

    def _t(self, name: str, schema: T.StructType) -> LoggedTable:
        return LoggedTable(self.spark, f"{self.root}/{name}", schema)

    @property
    def bronze(self) -> LoggedTable:
        return self._t("bronze", T.StructType([*BRONZE_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))

    @property
    def quarantine(self) -> LoggedTable:
        return self._t("quarantine", QUARANTINE_SCHEMA)

    @property
    def ingest_log(self) -> LoggedTable:
        """The files of each batch. The note of a commit is the number of the next batch."""
        return self._t("ingest_log", INGEST_LOG_SCHEMA)

    def logged_files(self) -> DataFrame:
        """``(batch_id, path)`` of every file bronze has read."""
        return self.ingest_log.read().select("batch_id", "path")

    @property
    def silver_changes(self) -> LoggedTable:
        return self._t("silver_changes", CHANGE_SCHEMA)

    @property
    def silver_snapshots(self) -> LoggedTable:
        """The latest change row of every key as of a commit of the change rows."""
        return self._t("silver_snapshots", CHANGE_SCHEMA)

    def silver_changes_before(self, mb: int | None = None) -> DataFrame:
        """Change rows that decide the state before commit ``mb`` (all when
        None): the latest snapshot below it, plus the change rows written after
        that snapshot."""
        snaps = [i for i in self.silver_snapshots.committed_ids() if mb is None or i < mb]
        changes = self.silver_changes.read(snaps[-1] if snaps else -1, mb)
        if snaps:
            changes = changes.unionByName(self.silver_snapshots.read(snaps[-1] - 1, snaps[-1] + 1))
        return changes.drop(COMMIT)

    @property
    def fact(self) -> LoggedTable:
        return self._t("fact_posts", FACT_SCHEMA)

    def dimension(self, name: str) -> LoggedTable:
        return self._t(f"dim_{name}s", DIM_SCHEMA)

    def tables(self) -> dict[str, tuple[LoggedTable, Callable[[], DataFrame]]]:
        """Every table with what a reader gets from it: all rows, or the current ones of keyed tables."""
        dims = {f"dim_{d}s": (self.dimension(d), partial(self.dimension_current, d)) for d in DIMENSIONS}
        return {
            "bronze": (self.bronze, self.bronze_rows), "quarantine": (self.quarantine, self.quarantine_rows),
            "silver": (self.silver_changes, self.silver_current), "fact_posts": (self.fact, self.fact_current),
        } | dims

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"

    # -- current contents -------------------------------------------------

    def bronze_rows(self) -> DataFrame:
        return self.bronze.read().drop(COMMIT)

    def quarantine_rows(self) -> DataFrame:
        return self.quarantine.read().drop(COMMIT)

    def silver_current(self) -> DataFrame:
        return current_from_changes(self.silver_changes_before())

    def fact_current(self) -> DataFrame:
        rows = self.fact.read()
        keyed = newest_per_key(rows.where(F.col(KEY).isNotNull()), [KEY], newest_first=["_commit_version", COMMIT], tiebreak=[])
        return keyed.unionByName(rows.where(F.col(KEY).isNull())).select(*FACT_COLUMNS)

    def dimension_current(self, name: str) -> DataFrame:
        return self.dimension(name).read().groupBy("member").agg(F.max("update_time").alias("update_time"))


# ---------------------------------------------------------------------------
# Bronze


# A value no text field holds: an unquoted empty field reads as NULL, while a
# quoted empty field ("") keeps its empty string, as stored.
NO_TEXT = "\u0000"
# Characters that a reader takes in at a time. By default it is a million, set aside anew for every file, however small.
READ_AT_ONCE = 16 << 10


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Headed CSV snapshots under ``landing_dir`` (any depth) as a stream under
    the declared landing schema, with each row's file ``path``. Columns bind by
    position; a byte-order mark is skipped; NULL and empty text stay apart;
    bad numbers read as NULL; hidden, temporary and non-CSV
    files are ignored; oldest files come first. A missing folder is created,
    so the stream can start before the first file lands."""
    ensure_folder(spark, landing_dir)
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("nullValue", NO_TEXT)
        .option("inputBufferSize", READ_AT_ONCE)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .csv(landing_dir)
        .select(*LANDING_COLUMNS, F.col("_metadata.file_path").alias("path"))
    )


def landing_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The snapshot files under ``landing_dir`` as a stream of file entries
    (``path``, ``modificationTime``, ``length``, ``content``, ``uri``: the path as rows read from the file name it), oldest
    first, at most ``files_per_trigger`` per micro-batch. Contents are read only where they are asked for, and
    files without data rows are listed like any other."""
    ensure_folder(spark, landing_dir)
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(landing_dir)
        .select("path", "modificationTime", "length", "content", F.col("_metadata.file_path").alias("uri"))
    )


CSV_OPTIONS = {"escape": '"', "encoding": "UTF-8", "nullValue": NO_TEXT}


def read_snapshot_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of the given headed CSV snapshots under the declared landing schema,
    with each row's ``path`` (same reading rules as ``landing_stream``)."""
    return (
        spark.read.schema(LANDING_SCHEMA)
        .options(header=True, multiLine=True, inputBufferSize=READ_AT_ONCE, **CSV_OPTIONS)
        .csv(paths)
        .select(*LANDING_COLUMNS, F.col("_metadata.file_path").alias("path"))
    )


# A field may hold line ends and commas in quotes, doubled quotes included; any other line end closes the record.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+)?+|[^,\n]*+)'
RECORD = rf"(?=[^\n]){FIELD}(?:,{FIELD})*+"


def split_snapshot_files(files: DataFrame) -> DataFrame:
    """Entries and rows of snapshot files whose contents are at hand: ``path``, ``uri``, ``modificationTime``, ``length``;
    for a file's entry ``header``, its first line, and ``split``; for each of its data rows ``row``, read by the rules of ``read_snapshot_files``.
    Rows are given only for files that are ``split``: large ones, and those whose first line ends in a carriage return, are left to that reader."""
    text = F.col("content").cast("string")
    small = F.col("length") < LARGE_FILE
    split = small & ~text.rlike(r"\A[^\r\n]*+\r")
    entry = ["path", "uri", "modificationTime", "length"]
    texts = files.select(
        *entry, split.alias("split"), F.when(small, F.regexp_extract(text, r"\A[^\r\n]*+", 0)).alias("header"),
        F.when(split, F.regexp_extract_all(F.regexp_replace(text, "\\A\ufeff", ""), F.lit(RECORD), F.lit(0))).alias("records"),
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_SCHEMA.fields)
    # The first record is the header, so every file has an entry, also without data rows.
    first = F.coalesce("at", F.lit(0)) == 0
    records = texts.select(*entry, "split", "header", F.posexplode_outer("records").alias("at", "record"))
    return records.select(
        *entry, F.when(first, F.col("split")).alias("split"), F.when(first, F.col("header")).alias("header"),
        F.when(~first, F.from_csv("record", schema, CSV_OPTIONS)).alias("row"),
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a file, read through the Hadoop filesystem (no job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def list_with_headers(files: DataFrame) -> list[Row]:
    """The entries of ``split_snapshot_files``, oldest first, each with its ``header`` line. Only large files, of which few
    are landed at a time, are opened one by one for it."""
    spark = files.sparkSession
    listed = files.where(F.col("split").isNotNull()).select("modificationTime", "path", "uri", "length", "split", "header").collect()
    large = [r for r in listed if r["length"] >= LARGE_FILE]
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        opened = list(pool.map(lambda r: Row(**r.asDict() | {"header": first_line(spark, r["path"])}), large))
    return sorted([r for r in listed if r["length"] < LARGE_FILE] + opened, key=lambda r: (r["modificationTime"], r["path"]))


def header_passes(header: str | None, suite: Suite) -> bool:
    """Whether a file's header line (byte-order mark ignored) names the columns that the suite's table-level rules
    declare, once the columns that the stage adds are there too. No header names none."""
    names = header.removeprefix("\ufeff").split(",") if header else []
    return all(rule.table_passes([*names, *STAGE_COLUMNS]) for rule in suite.table_rules)


def bronze_batch_logic(
    store: Store,
    suite: Suite | None,
    run_time: datetime | None = None,
    on_step: StepHook | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Callable[[DataFrame, int], None]:
    """Number the batches of a trigger's files, check them and write their rows together: quarantine
    first, then bronze. Without a suite everything is loaded unchecked."""

    def load(files: DataFrame, mb: int) -> None:
        spark = files.sparkSession
        # At most the per-trigger cap of files.
        listed = list_with_headers(files)
        if not listed:
            return
        first = int(store.ingest_log.last_note(mb) or 0)
        batch_of = {r["path"]: first + i // files_per_batch for i, r in enumerate(listed)}
        wrong = set()
        if suite is not None and suite.table_rules:
            passes = {header: header_passes(header, suite) for header in {r["header"] for r in listed}}
            wrong = {batch_of[r["path"]] for r in listed if not passes[r["header"]]}
        plan = spark.createDataFrame([(r["uri"], batch_of[r["path"]], r["path"]) for r in listed], "uri string, batch_id long, path string")
        status = spark.createDataFrame([(b, b not in wrong) for b in sorted(set(batch_of.values()))], "batch_id long, columns_ok boolean")
        # Spark gives a task only a few dozen small files; a few tasks per core write fewer files and start faster.
        tasks = max(4 * spark.sparkContext.defaultParallelism, sum(r["length"] for r in listed) // TASK_BYTES)
        read = files.where(F.col("row").isNotNull()).select("row.*", "uri").coalesce(tasks)
        others = [r["path"] for r in listed if not r["split"]]
        if others:
            read = read.unionByName(read_snapshot_files(spark, others).coalesce(tasks).withColumnRenamed("path", "uri"))
        rows = read.join(F.broadcast(plan.drop("path")), "uri").drop("uri")
        good, bad = route_batches(rows, suite, F.broadcast(status), run_time)
        store.quarantine.write(bad, mb)
        if on_step:
            on_step("quarantine_written", mb)
        store.bronze.write(good, mb)
        if on_step:
            on_step("bronze_written", mb)
        store.ingest_log.write(plan, mb, note=str(max(batch_of.values()) + 1))

    def process(files: DataFrame, mb: int) -> None:
        found = split_snapshot_files(files).persist()  # every file is opened once
        try:
            load(found, mb)
        finally:
            found.unpersist()

    return process


def run_bronze(
    spark: SparkSession,
    landing_dir: str,
    store: Store,
    suite: Suite | None,
    run_time: datetime | None = None,
    trigger: str = AVAILABLE_NOW,
    interval: str = "5 seconds",
    files_per_trigger: int = FILES_PER_TRIGGER,
    on_step: StepHook | None = None,
):
    """Start (and with ``available_now`` drain) the bronze stage."""
    source = landing_file_stream(spark, landing_dir, files_per_trigger)
    logic = bronze_batch_logic(store, suite, run_time or datetime.now(timezone.utc), on_step=on_step)
    return start_stage(source, logic, "bronze", store.checkpoint("bronze"), trigger, interval, skip_empty=False)


# ---------------------------------------------------------------------------
# Silver


def latest_images(changes: DataFrame) -> DataFrame:
    """Per key the change row that holds its current state (pre-images left
    out, deleted keys dropped, NULL keys kept), still in change layout."""
    from tierflow.schemas import CHANGE_COLUMNS, DELETE, UPDATE_POSTIMAGE, UPDATE_PREIMAGE

    images = changes.where(F.col("_change_type") != F.lit(UPDATE_PREIMAGE)).select(*CHANGE_COLUMNS)
    keyed = newest_per_key(
        images.where(F.col(KEY).isNotNull()), [KEY], newest_first=["_commit_version"],
        preferred=[F.col("_change_type") == F.lit(UPDATE_POSTIMAGE)],
    )
    return keyed.where(F.col("_change_type") != F.lit(DELETE)).unionByName(images.where(F.col(KEY).isNull()))


def silver_batch_logic(store: Store, run_time: datetime | None = None, snapshot_every: int = 20) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, mb: int) -> None:
        if mb not in store.silver_changes.committed_ids():
            rows = silver_input(batch, run_time)
            keys = rows.select(KEY).where(F.col(KEY).isNotNull()).distinct()
            prior = store.silver_changes_before(mb).join(keys, KEY, "left_semi")
            held = current_from_changes(prior).select(*SILVER_COLUMNS)
            replayed = replay_merge_if_changed(rows, KEY, "batch_id", METRIC_COLUMNS, tiebreak=list(LANDING_COLUMNS), existing=held)
            changes = replay_changes(replayed, KEY, "batch_id", SILVER_COLUMNS, run_time_col(run_time))
            store.silver_changes.write(changes, mb)
        if snapshot_every and (mb + 1) % snapshot_every == 0 and mb not in store.silver_snapshots.committed_ids():
            # Compaction: later batches read this snapshot instead of the whole history.
            store.silver_snapshots.write(latest_images(store.silver_changes_before(mb + 1)), mb)

    return process


def run_silver(
    spark: SparkSession,
    store: Store,
    run_time: datetime | None = None,
    trigger: str = AVAILABLE_NOW,
    interval: str = "5 seconds",
    starting_version: int = 0,
    snapshot_every: int = 20,
):
    """Start (and with ``available_now`` drain) the silver stage over bronze,
    compacting its state every ``snapshot_every`` micro-batches."""
    logic = silver_batch_logic(store, run_time or datetime.now(timezone.utc), snapshot_every)

    def from_start(rows: DataFrame, mb: int) -> None:
        logic(rows.drop(COMMIT), mb)

    logic_of_rows = store.bronze.following(lambda rows, mb: non_empty_batches(from_start)(rows.where(F.col("batch_id") >= starting_version), mb))
    return start_stage(store.bronze.commits(), logic_of_rows, "silver", store.checkpoint("silver"), trigger, interval, skip_empty=False)


# ---------------------------------------------------------------------------
# Gold


def _fact_with_version(rows: DataFrame) -> DataFrame:
    from tierflow.functions.classify import classify_format

    return rows.withColumn("format", classify_format()).withColumn("update_time", F.col("_commit_timestamp")).select(*FACT_COLUMNS, "_commit_version")


def gold_batch_logic(store: Store, on_write: Callable[[str, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """Fact upsert and the three dimension refreshes from one cached batch."""

    def process(batch: DataFrame, mb: int) -> None:
        winners = latest_change_per_key(batch)
        keyed = newest_per_key(winners.where(F.col(KEY).isNotNull()), [KEY], newest_first=["_commit_version"], tiebreak=[])
        final = keyed.unionByName(winners.where(F.col(KEY).isNull()))
        if store.fact.write(_fact_with_version(final), mb) and on_write:
            on_write("fact_posts", mb)
        for d in DIMENSIONS:
            members = batch.where(F.col(d).isNotNull()).groupBy(F.col(d).alias("member")).agg(F.max("_commit_timestamp").alias("update_time"))
            if store.dimension(d).write(members, mb) and on_write:
                on_write(f"dim_{d}s", mb)

    return process


def change_feed_stream(spark: SparkSession, path: str, starting_version: int = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """A keyed table's change rows stored as Parquet under ``path`` as a
    stream, from ``starting_version`` on, every change type included."""
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("_commit_version") >= F.lit(starting_version))


def run_gold(spark: SparkSession, store: Store, source: DataFrame | None = None, trigger: str = AVAILABLE_NOW, interval: str = "5 seconds", on_write=None):
    """Start (and with ``available_now`` drain) the gold stage; by default it
    reads silver's change rows from version 0."""
    logic = gold_batch_logic(store, on_write)
    if source is not None:
        return start_stage(source, logic, "gold", store.checkpoint("gold"), trigger, interval)
    followed = store.silver_changes.following(non_empty_batches(logic))
    return start_stage(store.silver_changes.commits(), followed, "gold", store.checkpoint("gold"), trigger, interval, skip_empty=False)


# ---------------------------------------------------------------------------
# All three


def run_medallion(spark: SparkSession, landing_dir: str, store: Store, suite: Suite | None, run_time: datetime | None = None) -> None:
    """Bronze, then silver, then gold, each draining what is pending before the
    next starts. A failed stage raises and the later ones do not run."""
    run_bronze(spark, landing_dir, store, suite, run_time)
    run_silver(spark, store, run_time)
    run_gold(spark, store)


__all__ = ["Store", "run_bronze", "run_silver", "run_gold", "run_medallion", "landing_stream", "change_feed_stream"]
