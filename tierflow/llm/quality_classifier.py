"""Quality classifier: ordinal regression on graded documents.

A document's words, marks and a few counts of its form are hashed to weights, whose
sum is its score. One set of weights serves all grades; ordered thresholds on the score cut
it into grades: the chance of a grade of at least k is the logistic function of
the score less the k-th threshold. From these chances follow the expected grade
and the selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tierflow.sources.tables import read_table

FEATURES = 1 << 18
SAMPLE = 10_000  # graded documents that the model is fitted on, at most
STEPS = 200
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_TO_WORDS = bytes(32 if b in _MARKS else b for b in range(256))
_TO_MARKS = bytes(b if b in _MARKS else 32 for b in range(256))
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def features(text: str | None) -> np.ndarray:
    """Hashed features that a whole text has, each once: its words (A-Z lower-cased), its runs of
    marks, and on a logarithmic scale how many marks, capitals and repeats there are among
    its words. NULL counts as empty."""
    raw = (text or "").encode()
    words = raw.lower().translate(_TO_WORDS).split()
    marks = raw.translate(_TO_MARKS).split()
    distinct = set(words)
    total = len(words) + 1
    form = {
        b"marks": len(marks) / total,
        b"capitals": len(raw.translate(None, _NOT_CAPITALS)) / (len(raw) + 1),
        b"follows itself": sum(map(bytes.__eq__, words, words[1:])) / total,
        b"new words": len(distinct) / total,
    }
    found = {b"w" + w for w in distinct} | {b"m" + m for m in set(marks)} | {b"f%s %d" % (k, round(2 * np.log2(v + 1 / 64))) for k, v in form.items()}
    return np.fromiter({xxh32_intdigest(x) % FEATURES for x in found}, dtype=np.int32)


@dataclass
class GradeModel:
    """Weights of the hashed features, and the thresholds between grades in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the chance of a grade of at least 1, 2, ..."""
        scores = np.array([self.weights[features(t)].sum() for t in texts], dtype=np.float64).reshape(-1, 1)
        return _logistic(scores - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, penalty: float = 1e-3) -> GradeModel:
    """Maximum likelihood with a squared penalty, by Adam over all rows at once. Features of
    a single row are left out. Without any rows, every text surely has the highest grade."""
    n = len(rows)
    if not n:
        return GradeModel(np.zeros(FEATURES, dtype=np.float32), np.full(n_grades - 1, -40.0))
    columns = np.concatenate(rows)
    of = np.repeat(np.arange(n), [len(r) for r in rows])
    common = np.bincount(columns, minlength=FEATURES)[columns] > 1
    of = of[common]
    used, columns = np.unique(columns[common], return_inverse=True)
    start = np.array([np.log((np.sum(grades < k) + 1) / (np.sum(grades >= k) + 1)) for k in range(1, n_grades)])
    # First threshold, then logarithms of the gaps: any values keep the thresholds in order.
    params = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        weights, cuts = params[: len(used)], np.cumsum(np.concatenate([params[len(used) :][:1], np.exp(params[len(used) + 1 :])]))
        score = np.bincount(of, weights=weights[columns], minlength=n)
        at_least = np.hstack([np.ones((n, 1)), _logistic(score[:, None] - cuts), np.zeros((n, 1))])
        slope = at_least * (1 - at_least)
        rows_at = np.arange(n)
        chance = np.maximum(at_least[rows_at, grades] - at_least[rows_at, grades + 1], 1e-12)
        lower, upper = slope[rows_at, grades] / chance, slope[rows_at, grades + 1] / chance
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, grades, lower)
        np.add.at(by_cut, grades + 1, -upper)
        by_cut = by_cut[1:-1]
        gaps = [by_cut[k:].sum() * np.exp(params[len(used) + k]) for k in range(1, n_grades - 1)]
        slopes = np.concatenate([-np.bincount(columns, weights=(lower - upper)[of], minlength=len(used)), [by_cut.sum()], gaps]) / n
        slopes[: len(used)] += penalty * weights
        first = 0.9 * first + 0.1 * slopes
        second = 0.99 * second + 0.01 * slopes**2
        params = params - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    all_weights = np.zeros(FEATURES, dtype=np.float32)
    all_weights[used] = params[: len(used)]
    return GradeModel(all_weights, np.cumsum(np.concatenate([params[len(used) :][:1], np.exp(params[len(used) + 1 :])])))


def chances(text: Column, model: GradeModel) -> Column:
    """For a text column, the chances of a grade of at least 1, 2, ... as array<double>."""

    @F.pandas_udf("array<double>")
    def grade_chances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(model.tails(texts.tolist())), dtype=object)

    return grade_chances(text)


def learn_grades(docs: DataFrame, grades: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> GradeModel:
    """Fit a model on documents with a known ``grade`` (0 to ``n_grades`` - 1).

    At most ``sample`` graded ids are used, chosen by a hash of the id. Where an id is graded
    more than once the lowest grade counts; NULL ids and grades are left out.
    """
    known = grades.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade")).dropna()
    chosen = known.groupBy("id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("id"), "id").limit(sample)

    @F.pandas_udf("array<int>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t) for t in texts], dtype=object)

    # The sample has a fixed bound, so it fits on every executor and on the driver.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.select("grade", hashed("text").alias("features")).toPandas()
    return fit([np.asarray(x, dtype=np.int32) for x in rows["features"]], rows["grade"].to_numpy(dtype=np.int64), n_grades)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 poor, 1 fair but toxic, 2 good."""
    poor, toxic = F.col("quality") == 0, F.col("toxic") == 1
    return labels.select("doc_id", F.when(poor, 0).when(toxic, 1).when(F.col("quality").isNotNull(), 2).alias("grade"))


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's chance of being at least fair and of being good, its expected grade
    (0 poor, 1 toxic, 2 good), and whether it is kept: if it is more likely good than not."""
    docs = read_table(spark, tables, "documents")
    model = learn_grades(docs, label_grades(read_table(spark, tables, "labels")), n_grades=3)
    scored = docs.select("doc_id", chances(F.col("text"), model).alias("p"))
    fair, good = F.col("p")[0], F.col("p")[1]
    return scored.select(
        "doc_id", fair.alias("p_fair"), good.alias("p_good"), (fair + good).alias("expected_grade"), (good >= 0.5).alias("kept")
    )
