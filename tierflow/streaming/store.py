"""Tables kept as one folder per batch, written idempotently, and tables
whose contents and schema are replaced by writing a new version.

A batch table holds ``<root>/<batch_col>=<id>/`` folders. Batches are written
with dynamic partition overwrite: Spark stages the files in a hidden folder
and moves each batch folder into place only when the whole write commits, so
a batch folder that exists is complete. A batch whose folder exists is never
written again, so replaying a batch id (after a restart, or a failure between
two sinks) adds nothing - and no committed file is ever renamed, which would
make a downstream file stream read its rows twice.

Reads discover the batch folders as a partition column, with a declared
schema (no inference), so an empty or missing table still has its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.session import MOVED_BY_TASKS, few_listing_tasks

CHECKPOINT_FILES_CONF = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if it does not exist yet."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def quick_local_checkpoints(spark: SparkSession, checkpoint: str) -> None:
    """Have streams with a checkpoint on a local or mounted disk write its logs through Hadoop's plain file system. By
    default Spark uses an interface that starts a process for every look-up there, which takes longer than a small
    micro-batch. The logs stay the same. A choice that the session makes itself stays too."""
    if spark.conf.get(CHECKPOINT_FILES_CONF, None) is None and _fs(spark, checkpoint)[1].getUri().getScheme() == "file":
        spark.conf.set(CHECKPOINT_FILES_CONF, PLAIN_CHECKPOINT_FILES)


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small UTF-8 file unless it already exists; returns whether it wrote.
    The file is written under a hidden name and renamed into place."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


class BatchFolderTable:
    """Append-only table with one committed folder per batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, batch_col: str = "batch_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.batch_col = batch_col

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/{self.batch_col}={int(batch_id)}"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self.folder(batch_id))

    def committed_ids(self) -> list[int]:
        prefix = f"{self.batch_col}="
        ids = (n[len(prefix):] for n in child_names(self.spark, self.root) if n.startswith(prefix))
        return sorted(int(i) for i in ids if i != "__HIVE_DEFAULT_PARTITION__")  # rows without a batch id

    def _write_new(self, df: DataFrame) -> None:
        cols = [f.name for f in self.schema.fields]
        (
            df.select(*cols, F.col(self.batch_col).cast("long"))
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **MOVED_BY_TASKS)
            .partitionBy(self.batch_col)
            .parquet(self.root)
        )

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is committed.
        Returns whether anything was written. Write errors propagate."""
        if self.committed(batch_id):
            return False
        self._write_new(df.withColumn(self.batch_col, F.lit(int(batch_id)).cast("long")))
        return True

    def write_batches(self, df: DataFrame) -> None:
        """Write every batch of ``df`` (rows carry ``batch_col``) not yet
        committed, in one job; committed batches are skipped. Rows are gathered by
        batch first, so that small batches make one file each; with adaptive
        execution, which streams switch off, large ones are split."""
        done = self.committed_ids()
        if done:
            ids = self.spark.createDataFrame([(i,) for i in done], f"{self.batch_col} long")
            df = df.join(ids, self.batch_col, "left_anti")
        self._write_new(df.hint("rebalance", self.batch_col))

    def full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(self.batch_col, T.LongType(), True)])

    def read(self) -> DataFrame:
        """All committed rows, with the batch id column."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.full_schema())
        few_listing_tasks(self.spark)
        return self.spark.read.schema(self.full_schema()).option("basePath", self.root).parquet(self.root)

    def read_before(self, batch_id: int) -> DataFrame:
        """Rows of batches numbered below ``batch_id`` (partition-pruned)."""
        return self.read().where(F.col(self.batch_col) < F.lit(int(batch_id)))

    def ensure(self) -> None:
        """Create the table's folder if it does not exist yet."""
        ensure_folder(self.spark, self.root)

    def stream(self, max_files_per_trigger: int | None = None, starting_batch: int = 0) -> DataFrame:
        """The table's new files as a stream from ``starting_batch`` on, with the
        batch id column. Files removed later are never reported."""
        self.ensure()
        reader = self.spark.readStream.schema(self.full_schema()).option("basePath", self.root)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        src = reader.option("maxFileAge", "36500d").parquet(self.root)
        return src.where(F.col(self.batch_col) >= F.lit(int(starting_batch)))


class VersionedTable:
    """A table replaced as a whole - contents and schema - by writing a new
    version folder ``<root>/version=<n>``; readers see the highest version.
    Earlier versions stay readable and nothing is deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _all_versions(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in child_names(self.spark, self.root) if n.startswith("version="))

    def versions(self) -> list[int]:
        """Versions whose write completed."""
        return [v for v in self._all_versions() if path_exists(self.spark, f"{self.root}/version={v}/_SUCCESS")]

    def overwrite(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        every = self._all_versions()
        version = (every[-1] + 1) if every else 0
        df.write.mode("errorifexists").parquet(f"{self.root}/version={version}")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no version of {self.root}")
        v = versions[-1] if version is None else version
        return self.spark.read.parquet(f"{self.root}/version={v}")
