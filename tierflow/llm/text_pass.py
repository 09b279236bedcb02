"""One pass of Python over a text column, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def pass_small_batches(spark: SparkSession) -> None:
    """Have Spark pass texts to Python in batches of about 4 MB. By default they have up to 64 MB, which
    executors and Python workers hold several times over. A size that the session sets itself stays."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "4m")


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Offset and length of slices of rows whose texts have about SLICE_BYTES, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and size + n > SLICE_BYTES:
            yield start, i - start
            start, size = i, 0
        size += n + 64  # so that many empty texts make a slice too
    if start < len(sizes):
        yield start, len(sizes) - start


def with_text_results(docs: DataFrame, text_col: str, results: dict[str, tuple[str, pa.DataType]], work: Callable[..., tuple], others: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with new columns, whose values ``work`` gives for each text (and the values of the columns ``others``).

    ``results`` names the columns with their SQL and Arrow types; columns of ``docs`` that have such a name are
    replaced. A task has one Python worker and holds the results of about a megabyte of text at a time.
    """
    pass_small_batches(docs.sparkSession)
    inputs = [text_col, *others]
    kept = [c for c in docs.columns if c not in results]
    # Numbered names, as mapInArrow doesn't take names with dots.
    numbered = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)), *(F.col(f"`{c}`").alias(f"i{i}") for i, c in enumerate(inputs)))
    types = [kind for _, kind in results.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.columns[len(kept) :]
            for start, length in _slices(given[0]):
                found = zip(*map(work, *(c.slice(start, length).to_pylist() for c in given)))
                columns = [c.slice(start, length) for c in batch.columns[: len(kept)]] + [pa.array(values, kind) for values, kind in zip(found, types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = numbered.select(numbered.columns[: len(kept)]).schema
    for i, (kind, _) in enumerate(results.values()):
        schema = schema.add(f"r{i}", DataType.fromDDL(kind))
    return numbered.mapInArrow(run, schema).toDF(*kept, *results)
