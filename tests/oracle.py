"""Compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(v) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _sort_key(x, digits: int):
    if isinstance(x, float):
        return (False, f"{round(x, digits) + 0.0:.{digits}f}")
    if isinstance(x, tuple):
        return (x is None, str(tuple(_sort_key(y, digits) for y in x)))
    return (x is None, str(x))


def _rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple(_sort_key(x, digits) for x in r))


def _close(a, b, digits: int) -> bool:
    """Equal, with floats equal up to 10^-digits (sums in another order
    differ in the last bits)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** -digits, abs_tol=10.0 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def spark_rows(sdf, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols, dtype=object)
    return cols, _rows(pdf, digits)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    pdf = pd.DataFrame(data, columns=cols, dtype=object)
    return cols, _rows(pdf, digits)


def assert_matches(sdf, con, sql: str, digits: int = 6) -> None:
    s_cols, s_rows = spark_rows(sdf, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), f"row count {len(s_rows)} != {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert _close(a, b, digits), f"first difference:\n spark  {a}\n duckdb {b}"
