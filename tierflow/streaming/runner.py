"""One way to run a stage: a named streaming query that hands each micro-batch
to batch logic (``foreachBatch``), with a checkpoint and a trigger.

* ``available_now`` - process everything pending, in as many micro-batches as
  the source's limits give, then stop; the call returns when it has.
* ``interval`` - run a micro-batch every ``interval``; the call returns the
  running query.

Empty micro-batches are skipped without writing, and each non-empty batch is
cached while its logic runs, so writing several targets reads it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.session import few_listing_tasks
from tierflow.streaming.store import quick_local_checkpoints

AVAILABLE_NOW = "available_now"
INTERVAL = "interval"


def non_empty_batches(process: Callable[[DataFrame, int], None], cache: bool = True) -> Callable[[DataFrame, int], None]:
    """Wrap batch logic so empty batches do nothing and others are cached once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if cache:
            batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            if cache:
                batch.unpersist()

    return run


def start_stage(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    name: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    interval: str = "5 seconds",
    skip_empty: bool = True,
) -> StreamingQuery:
    """Start ``source`` through ``process``; with ``available_now`` wait for it
    to finish and raise if it failed."""
    fn = non_empty_batches(process) if skip_empty else process
    writer = source.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger == INTERVAL:
        writer = writer.trigger(processingTime=interval)
    else:
        raise ValueError(f"unknown trigger {trigger!r}")
    few_listing_tasks(source.sparkSession)
    quick_local_checkpoints(source.sparkSession, checkpoint)
    query = writer.start()
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stage {name} failed: {query.exception()}")
    return query
