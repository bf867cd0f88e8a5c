"""Compare a Spark result with DuckDB running a query's expected-result SQL over the same files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("transfers", "legacy_transfers", "watchlist", "tokens")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out


def _is_null(v) -> bool:
    if isinstance(v, (tuple, list)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _cell_equal(a, b, rel: float) -> bool:
    if _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, columns=None):
    """Same column names and the same multiset of rows, floats within ``rel``."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(data_dir).sql(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    keys = columns or list(got.columns)

    def order(df):
        tmp = df.copy()
        sort_cols = []
        for c in keys:
            tmp[f"__k_{c}"] = df[c].map(
                lambda v: (_is_null(v), "" if _is_null(v) else (f"{v:.6e}" if isinstance(v, float) else str(v)))
            )
            sort_cols.append(f"__k_{c}")
        return tmp.sort_values(sort_cols).drop(columns=sort_cols).reset_index(drop=True)

    g, w = order(got), order(want)
    for i in range(len(g)):
        for c in g.columns:
            a, b = g.at[i, c], w.at[i, c]
            assert _cell_equal(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{g.iloc[i]}\n{w.iloc[i]}"
