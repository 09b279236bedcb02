"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.session import written


def component_roots(links: DataFrame, label: str) -> DataFrame:
    """Connected components of the graph with the edges ``links`` (src, dst long).

    Returns ``node`` and ``root``, one row per node that has an edge to another
    node; all nodes of a component share one root, a node of the component.

    Every round merges each node into the neighbour that comes first in a hashed
    order, so a constant share of the nodes disappears whatever the shape of the
    graph (long chains too). Nothing but the number of remaining edges reaches
    the driver.
    """

    def order(node: str):
        return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("n"))

    edges = written(links.select("src", "dst").where("src <> dst").distinct(), f"{label}-edges")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy("src").agg(F.min(order("dst")).alias("near"))
        merge = written(
            first.select(F.col("src").alias("node"), F.least(order("src"), "near")["n"].alias("into")), f"{label}-merge"
        )
        merges.append(merge)
        a = merge.select(F.col("node").alias("src"), F.col("into").alias("a"))
        b = merge.select(F.col("node").alias("dst"), F.col("into").alias("b"))
        merged = edges.join(a, "src").join(b, "dst").where("a <> b")
        edges = written(merged.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), f"{label}-edges")
    if not merges:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = merges[0].select("node", F.col("into").alias("root"))
    for merge in merges[1:]:
        step = merge.select(F.col("node").alias("root"), "into")
        roots = roots.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
    return written(roots, f"{label}-roots")
