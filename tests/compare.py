"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["epi_deaths", "epi_vaccinations", "parcel_sales"]


def duck(data_dir) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def same_rows(a, b) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)
