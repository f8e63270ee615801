"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Row

TABLES = ("trades", "trade_files", "markets", "bar_requests", "stored_bars", "recorder_beats")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _as_date(v):
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        if not isinstance(a, datetime.datetime) or not isinstance(b, datetime.datetime):
            return _as_date(a) == _as_date(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _close(x, y, rel, abs_tol) if not (isinstance(x, tuple) and len(x) == 2 and isinstance(x[0], str))
            else (x[0] == y[0] and _close(x[1], y[1], rel, abs_tol))
            for x, y in zip(a, b)
        )
    return str(a) == str(b) if type(a) is not type(b) else a == b


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple(
        (x is None, 0 if isinstance(x, (int, float)) else 1,
         x if isinstance(x, (int, float)) else str(_as_date(x)))
        for x in row
    )


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9) -> None:
    """Equal as multisets of rows, floats within a relative tolerance, columns by name."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(got.columns) == cols
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected result lacks {missing}"
    g = sorted(rows_of(got, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for a, b in zip(g, e):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
