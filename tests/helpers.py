"""Shared test helpers: DuckDB twins over the same Parquet tables, and
order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "country", "franchise", "locations", "menu", "truck", "order_header", "order_detail",
    "user_detail", "user_detail_2", "postal_codes", "history_day",
    "truck_changes", "menu_changes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return f"{data_root()}/{name}"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm_value(v, float_digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        if v == 0:
            return ("d", "0")
        return ("f", float(f"{v:.{float_digits}g}"))
    if isinstance(v, int):
        return ("d", str(Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return ("s", str(v))


def norm_rows(rows, float_digits: int = 9) -> Counter:
    return Counter(tuple(norm_value(v, float_digits) for v in r) for r in rows)


def diff_rows(got, want, float_digits: int = 9, show: int = 5) -> str:
    a, b = norm_rows(got, float_digits), norm_rows(want, float_digits)
    if a == b:
        return ""
    extra = list((a - b).elements())[:show]
    missing = list((b - a).elements())[:show]
    return (f"rows got={sum(a.values())} want={sum(b.values())}\n"
            f"unexpected: {extra}\nmissing: {missing}")


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()
