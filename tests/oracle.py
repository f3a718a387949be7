"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from msgflow.sources.tables import TABLE_NAMES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return list(df.columns), rows


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return cols, rows


def assert_same(df, con, sql: str, order_keys: list[str] | None = None) -> None:
    """Same columns and the same rows as a multiset; with ``order_keys`` the
    sequence of those columns must also agree (ties may come in any order)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if order_keys:
        idx = [s_cols.index(k) for k in order_keys]
        s_seq = [tuple(r[i] for i in idx) for r in s_rows]
        d_seq = [tuple(r[i] for i in idx) for r in d_rows]
        assert s_seq == d_seq, "row order differs"
    s_rows = sorted(s_rows, key=_key)
    d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), f"row count {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first differing row:\n spark {a}\n duck  {b}"
