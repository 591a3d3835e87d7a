"""Comparing Spark results with DuckDB over the same parquet tables, order-insensitively."""

from __future__ import annotations

import decimal

import duckdb

TABLES = [
    "daily_cases", "daily_vaccinations", "cities", "customers", "suppliers", "stock_items", "people",
    "sales_orders", "order_lines", "patients", "patient_phones", "recommendations",
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=repr)


def assert_matches_sql(df, sql: str, folder: str):
    got = rows_of(df)
    want = duck_rows(sql, folder)
    assert len(got) == len(want), f"{len(got)} rows, oracle {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
