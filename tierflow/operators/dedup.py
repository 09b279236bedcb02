"""Newest row per key.

Implemented as an aggregate, not a window: ``min`` over a struct whose leading
fields encode the wanted order and whose remaining fields are the row. The
aggregate runs partially before the shuffle, so a key that holds a third of
all rows is reduced to one row per input partition before it moves, and the
final task for that key sees only those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _descending_key(df: DataFrame, name: str) -> list[Column]:
    """Sort fields that put larger values first and NULLs last under ``min``."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        neg = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        neg = -c.cast("long")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        neg = -c.cast("double")
    elif isinstance(dtype, T.DateType):
        neg = -F.unix_date(c)
    else:
        raise TypeError(f"descending order on {dtype} is not supported")
    return [c.isNull(), neg]


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str] = ("extracted_time",),
    preferred: Sequence[Column] = (),
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is one group): the row with the
    greatest ``newest_first`` values (NULLs last); ties go to rows where the
    ``preferred`` boolean Columns are true, in order, then to the smallest row
    comparing ``tiebreak`` columns (default: all columns) left to right, NULLs
    first. Identical rows count once."""
    columns = df.columns
    tiebreak = list(columns) if tiebreak is None else list(tiebreak)
    sort_fields: list[Column] = []
    for name in newest_first:
        sort_fields.extend(_descending_key(df, name))
    for pref in preferred:
        sort_fields.append(~F.coalesce(pref, F.lit(False)))
    # The row itself comes last, each column once: those that break ties first.
    row = [*tiebreak, *(c for c in columns if c not in tiebreak)]
    place = {c: len(sort_fields) + i for i, c in enumerate(row)}
    sort_fields.extend(F.col(c) for c in row)
    packed = F.struct(*[f.alias(f"_k{i}") for i, f in enumerate(sort_fields)])
    key_aliases = [F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]
    return df.groupBy(*key_aliases).agg(F.min(packed).alias("_w")).select(*[F.col(f"_w._k{place[c]}").alias(c) for c in columns])
