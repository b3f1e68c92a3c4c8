"""Run reference SQL on DuckDB over Parquet tables and compare with Spark results."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("primary_person", "units", "charges", "damages", "crashes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def rows(seq):
    return sorted((tuple(_norm(v) for v in r) for r in seq), key=_key)


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows(cur.fetchall())


def spark_rows(df):
    return df.columns, rows(tuple(r) for r in df.collect())


def assert_same(df, con, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
