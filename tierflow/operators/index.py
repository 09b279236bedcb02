"""Distributed row numbering and running totals.

``dense_index`` numbers rows 0..n-1 in a global order without moving all rows
into one task: rows are range-partitioned on the order, sorted within each
partition, and each partition's count gives the offset of its first row. Only
the per-partition counts (one row per partition) are combined in one place.

The partitioned rows are written once before they are counted. Counting and
numbering would otherwise each sample their own range bounds, and the offsets of
one wouldn't fit the rows of the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.session import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition record number in the low 33 bits


def dense_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``name``: the 0-based position of each row in ``order_by``.

    The order should be total (or ties should be identical rows): then the
    numbering is the same every time the plan is evaluated, including after a
    lost partition is recomputed.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = written(ranged.withColumn("_mono", F.monotonically_increasing_id()), "row-index")
    tagged = placed.withColumn("_part", F.shiftright("_mono", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, so safe to broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_mono", "_part", "_local", "_offset")
    )


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: str,
    name: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this
    one in ``order_by`` (a total order). Rows are range-partitioned on the
    order; each partition sums its own rows and adds the totals of the
    partitions before it, so no task holds more than one range."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = written(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "running-total")
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so safe to broadcast.
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset")
