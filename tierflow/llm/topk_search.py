"""Exact top-k inner-product search by aggregation over sorted lists.

For every dimension there is a list of the candidates sorted by that component.
The lists are read in step, from the end that favours the query, never by random
access. What has been read, and the last value read in each list, bound every
candidate's score from below and above. Reading stops once all but a few
candidates are known to stay outside the top k; the scores of those few are
then worked out in full. The result is exact.

Candidates and queries are dealt out in blocks, so no task holds more than one
block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.vectors import finite_vectors, matrix
from tierflow.session import written
from tierflow.sources.tables import read_table

BLOCK = 4096
QUERY_BLOCK = 1024
READ_SHARES = (0.25, 0.5, 0.75, 1.0)  # of each list, after each round
FEW = 32  # candidates that are resolved in full rather than read on for


def best_of_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and score of each query's candidates that can be among
    its k best in this block; a row with the query's own id is no candidate."""
    lists = np.sort(rows, axis=0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T  # read from the largest, from the smallest
    active = np.arange(len(queries))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for share in READ_SHARES:
        depth = max(1, int(len(rows) * share))
        from_top, from_bottom = lists[-depth], lists[depth - 1]  # the last values read
        p, n = up[:, active], down[:, active]
        seen_top, seen_bottom = rows >= from_top, rows <= from_bottom
        upper = np.where(seen_top, rows, from_top) @ p + np.where(seen_bottom, rows, from_bottom) @ n
        lower = np.where(seen_top, rows, lists[0]) @ p + np.where(seen_bottom, rows, lists[-1]) @ n
        own = ids[:, None] == query_ids[active][None]
        upper[own] = lower[own] = -np.inf
        limit = np.partition(lower, -k, axis=0)[-k] if len(rows) > k else np.full(len(active), -np.inf)
        open_rows = (upper >= limit) & ~own
        done = (open_rows.sum(axis=0) <= max(FEW, k)) | (share == 1)
        row, query = np.nonzero(open_rows[:, done])
        found.append((active[done][query], row))
        active = active[~done]
        if not len(active):
            break
    query, row = (np.concatenate(x) for x in zip(*found))
    return query, row, np.einsum("ij,ij->i", rows[row], queries[query])


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both inputs have ``id`` (long, each once) and ``vector`` (arrays of whole numbers
    as doubles, their inner products below 2**53); only vectors of one length are
    compared, and a candidate with the query's own id is left out. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id. A
    query with fewer than ``k`` candidates returns them all.
    """

    def count(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    c_blocks, q_blocks = count(candidates, BLOCK), count(queries, QUERY_BLOCK)
    left = candidates.select("id", "vector", F.size("vector").alias("width"), block(c_blocks).alias("c"), every(q_blocks).alias("q"))
    right = queries.select("id", "vector", F.size("vector").alias("width"), every(c_blocks).alias("c"), block(q_blocks).alias("q"))
    right = right.toDF(*right.columns)  # new column identities, as both sides may stem from one table

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        ids, query_ids = rows["id"].to_numpy(), asked["id"].to_numpy()
        query, row, score = best_of_block(ids, matrix(rows["vector"]), query_ids, matrix(asked["vector"]), k)
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        starts = np.searchsorted(query, query)  # first place of each query
        best = np.arange(len(query)) - starts < k
        return pd.DataFrame({"query_id": query_ids[query[best]], "id": ids[row[best]], "score": score[best].astype(np.int64)})

    keys = ["width", "c", "q"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings with the highest inner product, for every embedding whose id
    is divisible by 50. Components are scaled to whole numbers, floor(256 x).

    Vectors that are NULL, empty or hold NULL or non-finite components take no part.
    """
    found = finite_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding")
    scaled = written(found.select("id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector")), "scaled-vectors")
    best = top_k(scaled, scaled.where("id % 50 = 0"), k=5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
