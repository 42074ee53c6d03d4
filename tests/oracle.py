"""Compare a Spark job's result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW = ("enterprise", "denomination", "address", "activity", "contact", "establishment",
       "code", "filing_line", "filing_payload", "api_response", "statute_payload", "register_page",
       "fetch_attempt")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except Exception:
        pass
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _rows_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    out = []
    for r in rows:
        out.append(tuple(_norm(pd.Timestamp(x) if hasattr(x, "tzinfo") and x is not None
                               and not isinstance(x, (str, bytes)) and hasattr(x, "hour")
                               else x) for x in r))
    return cols, out


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, con, sql, rel_tol=1e-9, abs_tol=1e-6):
    """Same columns and same multiset of rows, floats compared with a tolerance."""
    cols, want = _rows_duck(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = _rows_spark(df)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if g == w:
            continue
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
