"""Session helpers: a local session for development, and the shared work folder
where jobs keep tables, stream checkpoints and lineage cuts.

On a cluster the work folder is the one named by ``spark.checkpoint.dir``
(shared storage every executor sees). Only when that setting is absent in a
local session is a fresh private folder under the system temp directory made and
registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Write option for many small files: tasks move their own files into place, which otherwise one thread does at the end.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "tierflow") -> SparkSession:
    """A local-mode session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. If unset, a local session gets a fresh temp
    folder; on a cluster, whose executors couldn't read it, that is an error."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    Later jobs read the files instead of repeating the work, also after an
    executor is lost, and equal values stay equal however often they are read.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_listing_tasks(spark: SparkSession) -> None:
    """Have Spark look up many paths with a hundred tasks. By default it starts one for every path, up to
    10,000, which takes far longer than the look-ups. A number that the session sets itself stays."""
    if spark.conf.get(LISTING_TASKS_CONF, None) is None:
        spark.conf.set(LISTING_TASKS_CONF, "100")
