"""Helpers that run a Spark job and its reference SQL (DuckDB) on the same tables."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb

TABLES = [
    "order_feed",
    "seed_restaurants",
    "seed_payment_methods",
    "seed_delivery_statuses",
    "customer_dim_prior",
    "feed_csv_lines",
]


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    g, e = sorted(got, key=repr), sorted(expected, key=repr)
    if g == e:
        return True, ""
    only_g = [r for r in set(g) - set(e)][:3]
    only_e = [r for r in set(e) - set(g)][:3]
    return False, f"{len(got)} vs {len(expected)} rows; only spark {only_g}; only sql {only_e}"
