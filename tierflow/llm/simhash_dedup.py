"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint condenses a document's word shingles; documents whose fingerprints
differ in few bits are near copies. Candidate pairs come from the pigeonring
principle. The 64 bits form a ring of four 16-bit segments. If two fingerprints
differ in at most d bits overall, then from some segment on, every chain of
1, 2, 3 and 4 consecutive segments differs in at most 1/4, 2/4, 3/4 and 4/4 of d
bits. For d up to 3 the first segment must thus be equal and the second may
differ in one bit, which 32-bit join keys find directly; longer chains then prune
the candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierflow.llm.components import component_roots
from tierflow.session import written
from tierflow.sources.tables import read_table

SEGMENTS = 4
SEGMENT_BITS = 16
HASH_SEED = 42
_CHUNK = 1 << 16  # shingle hashes whose bits are unpacked at a time


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is set if it is set in over half the XXH64 hashes
    of the shingles, repeats included. Words are split at ASCII white space after
    lower-casing A-Z. A text with fewer words than a shingle is one shingle; one
    without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array(list(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start : start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit number (NULL counts as empty)."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (src, dst) of different values of ``prints.fingerprint`` that differ in
    at most ``max_distance`` bits (0 to 3). ``prints`` holds each value once."""
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be 0 to {SEGMENTS - 1}")
    budget = [max_distance * chain // SEGMENTS for chain in range(SEGMENTS + 1)]

    def turned(value: str, start: int) -> Column:
        shift = SEGMENT_BITS * start
        moved = F.shiftleft(value, shift).bitwiseOR(F.shiftrightunsigned(value, 64 - shift)) if start else F.col(value)
        return moved

    def key(value: str, start: int) -> Column:
        """Start segment and the 32 bits of the two segments that begin there."""
        return F.shiftrightunsigned(turned(value, start), 32).bitwiseOR(F.lit(start << 32))

    flips = [0] + [1 << bit for bit in range(SEGMENT_BITS)] * (budget[2] > 0)
    stored = prints.select(
        F.col("fingerprint").alias("dst"), F.explode(F.array(*(key("fingerprint", s) for s in range(SEGMENTS)))).alias("key")
    )
    probes = prints.select(
        F.col("fingerprint").alias("src"),
        F.explode(F.array(*(key("fingerprint", s).bitwiseXOR(F.lit(f)) for s in range(SEGMENTS) for f in flips))).alias("key"),
    )
    found = probes.join(stored, "key").where("src < dst")
    differing = F.col("src").bitwiseXOR(F.col("dst"))
    start = F.shiftright("key", 32)
    ring = F.coalesce(
        *(F.when(start == s, F.shiftleft("bits", SEGMENT_BITS * s).bitwiseOR(F.shiftrightunsigned("bits", 64 - SEGMENT_BITS * s))) for s in range(1, SEGMENTS)),
        F.col("bits"),
    )
    chained = found.withColumn("bits", differing).where(F.bit_count(F.shiftrightunsigned(ring, SEGMENT_BITS)) <= budget[3])
    return chained.where(F.bit_count("bits") <= max_distance).select("src", "dst").distinct()


def _classes(rows: DataFrame, max_distance: int) -> DataFrame:
    """For ``rows`` of id and fingerprint: each fingerprint once, with ``component_id``, the
    smallest id of all rows linked to it, and ``least``, the smallest fingerprint among those with that id."""
    prints = written(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = component_roots(close_fingerprints(prints, max_distance), "simhash")
    linked = written(prints.join(roots, F.col("fingerprint") == F.col("node")).select("fingerprint", "root", "least"), "linked-fingerprints")
    # NULL ids come last: another id is the component's wherever there is one.
    first = F.min(F.struct(F.col("least").isNull().alias("none"), "least", "fingerprint")).alias("first")
    merged = linked.join(linked.groupBy("root").agg(first), "root").select("fingerprint", F.col("first.least").alias("component_id"), F.col("first.fingerprint").alias("kept_print"))
    single = prints.join(roots, F.col("fingerprint") == F.col("node"), "left_anti")
    return written(merged.unionByName(single.select("fingerprint", F.col("least").alias("component_id"), F.col("fingerprint").alias("kept_print"))), "fingerprint-classes")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_distance`` bits.

    Returns one row per input row: the id under its own name, ``fingerprint``
    (16 lower-case hex digits) and ``component_id``, the smallest id reachable over
    links. Copies share a fingerprint and are compared once, however many there
    are. NULL and empty texts have fingerprint 0 and are linked like any other;
    rows with a NULL id are grouped too but never give the component its id (it is
    NULL if no row of the component has one). Repeated rows stay repeated; an empty
    table gives an empty result; other columns are ignored.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    return rows.join(_classes(rows, max_distance), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents, with one row kept of each group that ``simhash_groups`` finds: a row with
    the group's smallest id. All columns are kept. Of rows that share that id and the
    fingerprint, which are repeats, the one with the first text in sorted order stays."""
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    narrow = written(packed.select(F.col("row")[id_col].alias("id"), "fingerprint"), "fingerprints")
    classes = _classes(narrow, max_distance).where("kept_print = fingerprint").select("fingerprint", "component_id")
    # Few rows per fingerprint have its smallest id, so the rest of a large group goes before the sort.
    found = packed.join(classes, "fingerprint").where(F.col("row")[id_col].eqNullSafe(F.col("component_id")))
    place = F.row_number().over(Window.partitionBy("fingerprint").orderBy(F.col("row")[text_col]))
    return found.withColumn("place", place).where("place = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group: three-word
    shingles, linked at three or fewer differing bits."""
    return simhash_groups(read_table(spark, tables, "documents"))
