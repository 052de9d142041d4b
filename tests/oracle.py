"""Compare a Spark job with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if not isinstance(v, (np.ndarray, list, tuple, dict)) and pd.isna(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return np.datetime64(v, "us")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: pd.Series([_norm_value(v) for v in df[c].astype(object)], dtype=object)
                        for c in df.columns})
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same column set and the same multiset of rows, floats within tolerance."""
    assert set(actual.columns) == set(expected.columns), (sorted(actual.columns), sorted(expected.columns))
    cols = list(expected.columns)
    a = normalise(actual[cols])
    e = normalise(expected[cols])
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    ra = sorted(map(tuple, a.itertuples(index=False, name=None)), key=_sort_key)
    re_ = sorted(map(tuple, e.itertuples(index=False, name=None)), key=_sort_key)
    bad = [(x, y) for x, y in zip(ra, re_) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
