"""Checks that the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (array of doubles), one row per id.

    Leaves out rows with a NULL id and vectors that are NULL, empty or hold NULL,
    NaN or infinite components. Where an id is repeated, the smallest of its vectors
    (in array order) stands for it.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & usable).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64, copy=False)
