"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if hasattr(v, "isoformat") and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v)
    return v


def _isnull(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, (float, np.floating)) and math.isnan(v)


def _eq(a, b, tol: float) -> bool:
    if _isnull(a) or _isnull(b):
        return _isnull(a) and _isnull(b)
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(_eq(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float, np.number)) and isinstance(b, (int, float, np.number)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    try:
        return pd.Timestamp(a) == pd.Timestamp(b) if isinstance(a, (pd.Timestamp, np.datetime64)) else a == b
    except Exception:
        return a == b


def assert_frame_matches(actual: pd.DataFrame, expected: pd.DataFrame, key=None, tol: float = 1e-6) -> None:
    actual = _normalise(actual)
    expected = _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    cols = list(key) if key else list(actual.columns)
    def sort(df):
        tmp = df.copy()
        for c in cols:
            tmp[c] = tmp[c].map(lambda v: (_isnull(v), '' if _isnull(v) else (repr(v) if isinstance(v, tuple) else v)))
        order = tmp.sort_values(cols, na_position="first", kind="mergesort").index
        return df.loc[order].reset_index(drop=True)
    a = sort(actual)
    e = sort(expected)
    bad = []
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _eq(x, y, tol):
                bad.append((c, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches (column, row, spark, duckdb): {bad[:10]}"


def check(df, sql: str, root: str, key=None, tol: float = 1e-6) -> None:
    actual = df.toPandas()
    con = duck(root)
    expected = con.execute(sql).df()
    assert_frame_matches(actual, expected, key=key, tol=tol)
