"""Comparison of result tables: same rows, doubles equal to a tight tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)


def duckdb_result(data_dir: str, sql: str, tables=("leak_tests", "sheet_cells", "record_exports", "score_requests")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()
