"""Near-duplicate embedding vectors by sorted projection passes.

Equal vectors are linked first, and only one of each group goes on. Each pass then hashes every vector
to the signs of its projections on random directions, concatenated to one number, and sorts all vectors
by it: similar vectors agree in most signs and so tend to stand close together. Only vectors in
neighbouring windows of the sorted order are compared, by exact cosine; links found in
any pass are united to components.

Directions are drawn around the vectors' mean. Where vectors point a similar way, as embeddings often do, signs
around zero would hardly tell them apart. The number of passes follows from the number of vectors
and from how crowded they are, so that the expected recall falls with neither.

Links are then counted exactly inside each component. Vectors within half the
linking angle of the component's centre are all linked with each other and need
no comparison, so a tight group costs time in proportion to its size; the others
are compared with all members, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.components import component_roots
from tierflow.llm.vectors import finite_vectors, matrix
from tierflow.session import written
from tierflow.sources.tables import read_table

WINDOW = 1024
HASH_BITS = 48
BLOCK = 1024
ROWS_IN_ORDER = 50_000  # hashed rows, on average, that one task compares: many windows, as windows end with it


def passes_needed(rows: int, min_cosine: float, recall: float, mean_cosine: float = 0.0) -> int:
    """Passes after which a pair at exactly ``min_cosine`` has shared a window with
    probability ``recall``: both must agree in the first signs that cut ``rows`` down to
    a window, each with probability 1 - angle / pi. ``mean_cosine`` is that of all pairs; seen from the
    vectors' mean, it makes the angle wider."""
    seen = max(0.0, min_cosine - mean_cosine) / (1 - min(mean_cosine, min_cosine))
    agree = 1 - math.acos(min(seen, 1.0)) / math.pi
    met = agree ** max(0.0, math.log2(max(rows, 1) / WINDOW))
    return 1 if met >= recall else math.ceil(math.log(1 - recall) / math.log(1 - met))


def _means(units: DataFrame) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """For each length of vectors their mean and their number. Embeddings come in a few lengths, so few rows reach the driver."""
    parts = units.select(F.size("vector").alias("width"), F.posexplode("vector")).groupBy("width", "pos").agg(F.avg("col").alias("mean"), F.count("*").alias("n"))
    means: dict[int, np.ndarray] = {}
    counts = {}
    for r in parts.collect():
        means.setdefault(r["width"], np.zeros(r["width"]))[r["pos"]] = r["mean"]
        counts[r["width"]] = r["n"]
    return means, counts


def _hashes(passes: int, seed: int, means: dict[int, np.ndarray]):
    """A function for mapInPandas: one row per vector and pass, with the pass's sort key."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(HASH_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                centred = matrix(rows["vector"]) - means[width]
                for k in range(passes):
                    directions = np.random.default_rng([seed, k, width]).standard_normal((width, HASH_BITS))
                    signs = (centred @ directions > 0) @ weights
                    yield pd.DataFrame({"pass": k, "width": width, "sort_key": signs, "id": rows["id"].to_numpy(), "vector": rows["vector"].to_numpy()})

    return project


def _spanning_links(units: np.ndarray, first_new: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (later row, earlier row) that connect all linked rows. Row i is
    paired with its first linked row m, and with those others that m isn't linked to:
    the rest hang together with m by links among earlier rows."""
    linked = units @ units.T >= min_cosine
    earlier = np.tril(linked, -1)
    earlier[:first_new] = False
    first = earlier.argmax(axis=1)
    needed = earlier & ~linked[first]
    needed[np.arange(len(units)), first] = earlier.any(axis=1)
    return np.nonzero(needed)


def _compare_windows(min_cosine: float):
    """A function for mapInPandas over rows in sorted order: links between each window
    and itself and the window before it."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_of = None, None
        for batch in batches:
            for part, rows in batch.groupby(["pass", "width"], sort=False):
                units, ids = matrix(rows["vector"]), rows["id"].to_numpy()
                before = 0
                if held is not None and held_of == part:
                    before = len(held[0])
                    units, ids = np.concatenate([held[0], units]), np.concatenate([held[1], ids])
                for new in range(before, len(ids), WINDOW):
                    start = max(0, new - WINDOW)
                    a, b = _spanning_links(units[start : new + WINDOW], new - start, min_cosine)
                    if len(a):
                        yield pd.DataFrame({"src": ids[start + a], "dst": ids[start + b]})
                held, held_of = (units[-WINDOW:], ids[-WINDOW:]), part

    return compare


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _count_links(min_cosine: float):
    """For cogroup: links of outer vectors to members, and of core members to outer ones."""

    def count(outer: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if outer.empty or members.empty:
            return pd.DataFrame({"id": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64")})
        a, b = outer["id"].to_numpy(), members["id"].to_numpy()
        linked = (matrix(outer["vector"]) @ matrix(members["vector"]).T >= min_cosine) & (a[:, None] != b[None])
        core = members["core"].to_numpy(dtype=bool)
        return pd.DataFrame({"id": np.concatenate([a, b[core]]), "links": np.concatenate([linked.sum(axis=1), linked.sum(axis=0)[core]])})

    return count


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95, recall: float = 0.9999, seed: int = 7
) -> DataFrame:
    """Group vectors whose cosine (in double precision) is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (true for that smallest id). No link below the threshold is
    ever made; ``recall`` is the expected share of lone pairs at the threshold that
    are found, and closer pairs are found more surely.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components, and
    vectors of different lengths, are linked with nothing. Rows that repeat an id get
    the same answer, found for the smallest of their vectors. Rows with a NULL id come
    back with no links, a NULL component and ``kept`` false. Other columns are ignored.
    """
    spark = vectors.sparkSession
    found = finite_vectors(vectors, id_col, vector_col).withColumn("norm", F.sqrt(_dot("vector", "vector"))).where("norm > 0")
    units = written(found.select("id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector")), "unit-vectors")
    classes = written(units.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    copies = units.join(classes.where("copies > 1").select("vector", F.col("id").alias("dst")), "vector").select(F.col("id").alias("src"), "dst")
    means, counts = _means(classes)
    passes = max((passes_needed(counts[w], min_cosine, recall, float(m @ m)) for w, m in means.items()), default=1)
    hashed = classes.mapInPandas(_hashes(passes, seed, means), "pass int, width int, sort_key long, id long, vector array<double>")
    parts = math.ceil((1 + passes * sum(counts.values())) / ROWS_IN_ORDER)
    ordered = hashed.repartitionByRange(parts, "pass", "width", "sort_key", "id").sortWithinPartitions("pass", "width", "sort_key", "id")
    near = ordered.mapInPandas(_compare_windows(min_cosine), "src long, dst long")
    roots = component_roots(near.unionByName(copies), "projection")

    members = written(units.join(roots, F.col("id") == F.col("node")).select("root", "id", "vector"), "linked-vectors")
    sums = members.select("root", F.posexplode("vector")).groupBy("root", "pos").agg(F.sum("col").alias("sum"))
    centres = sums.groupBy("root").agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "sum"))), lambda p: p["sum"]).alias("centre"))
    centres = centres.withColumn("length", F.sqrt(_dot("centre", "centre")))
    # All vectors this close to one direction are within the linking angle of each other.
    half_angle = math.cos(math.acos(min_cosine) / 2) + 1e-9
    core = F.coalesce(_dot("vector", "centre") >= F.col("length") * half_angle, F.lit(False))
    members = written(members.join(written(centres, "centres"), "root").select("root", "id", "vector", core.alias("core")), "core-vectors")
    sizes = written(
        members.groupBy("root").agg(
            F.min("id").alias("component_id"), F.count_if("core").alias("cores"), F.count_if(~F.col("core")).alias("outers"), F.count("*").alias("size")
        ),
        "component-sizes",
    )

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK).cast("int")

    def block_of(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks(count)).cast("int")

    open_members = members.join(sizes.where("outers > 0"), "root")
    outer = open_members.where(~F.col("core")).withColumn("a", block_of("outers")).withColumn("b", F.explode(F.sequence(F.lit(0), blocks("size") - 1)))
    others = open_members.withColumn("b", block_of("size")).withColumn("a", F.explode(F.sequence(F.lit(0), blocks("outers") - 1)))
    counted = (
        outer.select("root", "a", "b", "id", "vector").groupBy("root", "a", "b")
        .cogroup(others.select("root", "a", "b", "id", "vector", "core").toDF("root", "a", "b", "id", "vector", "core").groupBy("root", "a", "b"))
        .applyInPandas(_count_links(min_cosine), "id long, links long")
    )
    extra = written(counted.groupBy("id").agg(F.sum("links").alias("links")), "counted-links")
    answers = members.join(sizes, "root").join(extra, "id", "left").select(
        F.col("id").alias("node"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.when(F.col("core"), F.col("cores") - 1).otherwise(0)).alias("n_links"),
    )
    rows = vectors.select(F.col(id_col).alias("id")).join(written(answers, "vector-links"), F.col("id") == F.col("node"), "left")
    component = F.coalesce("component_id", "id")
    return rows.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.95 or more and its group."""
    return linked_vectors(read_table(spark, tables, "embeddings"))
