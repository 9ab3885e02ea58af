"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

import candlewick

TABLES = ["candles", "chart_payloads", "listing_payloads", "frames", "trades", "trade_changes", "shortlist", "ratchets"]
SQL_DIR = Path(candlewick.__file__).parent / "jobs"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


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
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype("object")
        elif s.dtype == object:
            out[c] = s.map(_scalar)
    return out


def _scalar(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    return v


def _is_null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, (float, np.floating)) and math.isnan(v))


def _sort_key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (1, int(v))
    if isinstance(v, (int, np.integer)):
        return (1, int(v))
    if isinstance(v, (float, np.floating)):
        return (1, float(f"{float(v):.6g}"))
    return (2, str(v))


def rows_of(df: pd.DataFrame, key: list[str] | None):
    cols = list(df.columns)
    recs = [tuple(r) for r in df.itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    return sorted(recs, key=lambda r: tuple(_sort_key(r[i]) for i in idx))


def same_value(a, b, rel: float) -> bool:
    na = _is_null(a)
    nb = _is_null(b)
    if na or nb:
        return na and nb
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key: list[str] | None = None, rel: float = 1e-6,
                ordered: bool = False) -> None:
    got = _normalise(spark_df.toPandas())
    con = duck(data_dir)
    want = _normalise(con.execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} duckdb {len(want)}"
    g = [tuple(r) for r in got.itertuples(index=False, name=None)] if ordered else rows_of(got, key)
    w = [tuple(r) for r in want.itertuples(index=False, name=None)] if ordered else rows_of(want, key)
    for rg, rw in zip(g, w):
        assert all(same_value(a, b, rel) for a, b in zip(rg, rw)), f"spark {rg} != duckdb {rw}"
