"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("budget_exports", "revenue_lines", "expense_lines", "funding_sources", "served_totals")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return format(value, "f")
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.9g}")
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    return value


def rows(records) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} != sql {w}"
