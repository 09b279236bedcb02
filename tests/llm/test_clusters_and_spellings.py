"""Clusters and spelling variants equal plain Python over small tables. All rows are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tierflow.llm import centroid_clustering, spelling_variants

LETTERS = "aeét"


def variants(counts, times):
    """Each word's near words by trying every edit."""
    near = {}
    for w in counts:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in LETTERS for k in (0, 1)}
        near[w] = (edits - {w}) & counts.keys()
    best = {w: min(s, key=lambda v: (-counts[v], v)) for w, s in near.items() if s}
    form = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_spelling_variants(spark, parts, monkeypatch):
    rng = random.Random(5)
    counts = {"".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 7))): rng.randint(1, 60) for _ in range(1500)}
    rows = [*((w, n, 1) for w, n in counts.items()), (None, 5, 1)]
    df = spark.createDataFrame(rows, "word string, n int, root int").repartition(parts)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # ranges go on in the next batch
    try:
        got = spelling_variants.spelling_variants(df).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(counts) and set(map(tuple, got)) == variants(counts, 2)
    assert spelling_variants.spelling_variants(df.limit(0)).count() == 0
    lone = spark.createDataFrame([("word", 3)], "word string, n int")
    assert list(map(tuple, spelling_variants.spelling_variants(lone).collect())) == [("word", None, "word", 3, 0, None)]


def test_word_counts(spark, monkeypatch):
    texts = ["The THEIR their, théir Éclair1éclair ab", None, "", "their×their", "x " * 5000 + "word_" * 3000, "their×their"]
    got = spelling_variants.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_letters=4)
    want = Counter()
    for t in texts:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
        want.update(w for w in re.findall("[a-zA-ZÀ-ÿ]+", lower) if len(w) >= 4)
    assert {r["word"]: r["n"] for r in got.collect()} == want


def clusters(vectors, start, k, rounds):
    """Plain Python: lists of integers, one after another."""

    def nearest(v):
        distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return distances.index(min(distances)), min(distances)

    centroids = [vectors[i] for i in sorted(vectors, key=start)[:k]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in vectors.values():
            groups[nearest(v)[0]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = {i: nearest(v) for i, v in vectors.items()}
    inertia = Counter()
    for cluster, distance in found.values():
        inertia[cluster] += distance
    return {i: (c, d, inertia[c], sum(inertia.values()), ",".join(map(str, centroids[c]))) for i, (c, d) in found.items()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [300, 5, 0])
def test_clusters(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(i, [rng.gauss(i % 5 - 2, 0.3) for _ in range(64)]) for i in range(n)]
    rows[3:4] = [(3, rows[4][1])] if n else []  # equal vectors
    odd = [(900, None), (901, [0.1] * 63), (902, [math.nan] * 64), (903, [None] * 64), (904, [math.inf] * 64), (905, [1e300] * 64), (906, [])]
    spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroid_clustering.clustered_embeddings(spark, str(tmp_path)).collect()
    want = clusters({i: [math.floor(64 * x) for x in v] for i, v in rows}, lambda i: digest(f"1:{i}"), 16, 3)
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == {i: (*found, digest(c)) for i, (*found, c) in want.items()} and len(got) == n
