"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables,
as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "post_snapshots", "snapshot_files", "listing_pages", "post_state", "state_changes", "rule_suites", "events",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == int(f) and abs(f) < 2**53:
            return int(f)
        return float(f"{f:.10g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(canon(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    recs = df.collect()
    cols = df.columns
    out = Counter()
    for r in recs:
        out[tuple(canon(r[c]) for c in cols)] += 1
    return cols, out


def assert_same(df, sql: str, base_dir: str) -> None:
    cols, got = spark_rows(df)
    cur = duck(base_dir).execute(sql)
    names = [d[0] for d in cur.description]
    assert names == cols, (names, cols)
    want = Counter(tuple(canon(x) for x in rec) for rec in cur.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, {sum(extra.values())} only in Spark; "
        f"e.g. SQL {list(missing)[:2]} Spark {list(extra)[:2]}"
    )
