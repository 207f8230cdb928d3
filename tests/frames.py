"""Comparison helpers: a Spark result against a DuckDB statement, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int) -> Counter:
    out = Counter()
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, columns=None, digits: int = 6) -> Counter:
    columns = columns or df.columns
    pdf = pd.DataFrame([tuple(r) for r in df.select(*columns).collect()], columns=list(columns))
    return rows_of(pdf, columns, digits)


def sql_rows(con, sql: str, columns=None, digits: int = 6) -> Counter:
    pdf = con.execute(sql).df()
    columns = columns or list(pdf.columns)
    return rows_of(pdf, columns, digits)


def assert_same_rows(df, con, sql: str, columns=None, digits: int = 6) -> None:
    columns = columns or df.columns
    got = spark_rows(df, columns, digits)
    want = sql_rows(con, sql, columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
