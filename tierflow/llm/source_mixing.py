"""Mixing sources to target weights by their documents' due times.

Documents of a source are dealt in blocks. A source with weight w releases its j-th
block (from 0) at time j / w, must have dealt it by (j + 1) / w, and deals it at a fixed point
between the two; all blocks in the order of these times are the mix. At any time each source has
thus dealt what its weight says to within one block, and when a source has run out, the
others go on in the same proportion to each other.

The point differs from source to source, spread evenly by the golden ratio: else all
sources of like weight would deal at the same moment and crowd out the others. Times are
columns, so neither the number of sources nor their weights are limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.operators.index import dense_index
from tierflow.session import written
from tierflow.sources.tables import read_table

GOLDEN = (5**0.5 - 1) / 2
NUMBERED_TOGETHER = 1000  # rows, on average, that one task sorts at once


def tempered_shares(docs: DataFrame, source_col: str, exponent: float = 0.5) -> DataFrame:
    """``name`` and ``weight`` of every source, NULL among them: (documents of the source) ** exponent."""
    return docs.groupBy(F.col(source_col).alias("name")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame, shares: dict[str, float] | DataFrame, other_share: float = 1, source_col: str = "source", block_rows: int = 1,
    position: str = "mix_position", on_target: str = "on_target",
) -> DataFrame:
    """All rows of ``docs`` with their place in a mix of the sources.

    ``shares`` has a positive weight for each source, as a dict or as a DataFrame of names and weights;
    each source that it doesn't name, NULL among them, has the weight ``other_share``.

    ``position`` numbers the rows from 0 without gaps. Ordered by it, any two sources keep to the
    proportion of their weights to within one block of ``block_rows`` rows each, as long as both last.
    ``on_target`` is true until the first source has been due in full; up to there each source
    also has its share of all rows. No row is dropped or repeated.

    Within a source the order is a hashed one, the same in every run; rows that are equal in all columns are
    interchangeable. Columns that have the names of the two new ones are replaced.
    """
    if block_rows < 1 or min([other_share, *(shares.values() if isinstance(shares, dict) else [])]) <= 0:
        raise ValueError("shares must be positive, and block_rows 1 or more")
    if isinstance(shares, dict):
        shares = docs.sparkSession.createDataFrame([(name, float(share)) for name, share in shares.items()], "name string, weight double")
    names = [c for c in docs.columns if c not in (position, on_target)]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))
    rows = packed.select("row", F.col("row")[source_col].alias("source"), F.xxhash64(F.to_json("row") if _has_map(docs) else "row").alias("hash"))

    buckets = max(1, docs.count() // NUMBERED_TOGETHER)
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    counts = written(rows.groupBy("source", "bucket").agg(F.count("*").alias("n")), "mix-counts")
    weighed = counts.groupBy("source").agg(F.sum("n").alias("n")).join(shares.toDF("name", "weight"), F.col("source").eqNullSafe(F.col("name")), "left")
    weighed = weighed.select("source", "n", F.coalesce("weight", F.lit(other_share)).cast("double").alias("weight"))
    sources = written(dense_index(weighed, [F.desc("weight"), F.col("source")], name="rank"), "mix-sources")
    first_end = sources.agg(F.min(F.col("n") / block_rows / F.col("weight"))).first()[0]

    before = F.sum("n").over(Window.partitionBy("source").orderBy("bucket")) - F.col("n")
    offsets = counts.select("source", "bucket", before.alias("before")).alias("o").join(sources.alias("s"), F.col("o.source").eqNullSafe(F.col("s.source")))
    offsets = written(offsets.select(F.col("o.source").alias("of"), F.col("bucket").alias("part"), "before", "rank", "weight"), "mix-offsets")
    in_bucket = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("hash")) - 1
    point = F.pmod(0.5 + F.col("rank") * GOLDEN, F.lit(1.0))
    timed = (
        rows.withColumn("in_bucket", in_bucket)
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
        .withColumn("number", F.col("before") + F.col("in_bucket"))
        .select("row", "rank", "number", ((F.floor(F.col("number") / block_rows) + point) / F.col("weight")).alias("due"))
    )
    placed = dense_index(timed, ["due", "rank", "number"], name="place")
    return placed.select("row.*", F.col("place").alias(position), (F.col("due") <= F.lit(first_end)).alias(on_target))


def _has_map(docs: DataFrame) -> bool:
    """Maps can't be hashed, but their JSON text can."""
    return any("map<" in kind for _, kind in docs.dtypes)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a mix in which large sources are damped: shares go by the
    square root of their number of documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_shares(docs, "source"))
