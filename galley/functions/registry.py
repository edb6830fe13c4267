"""Functions callable by name from SQL and from DataFrame code.

Each is declared as a SQL function so that Catalyst inlines its body into the
calling plan; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# name -> (SQL argument list, return type, body)
SQL_FUNCTIONS = {
    "fahrenheit_to_celsius": (
        "f DECIMAL(35,4)", "DECIMAL(35,4)",
        "CAST(round(CAST(f - 32 AS DECIMAL(31,4)) * CAST(0.555556 AS DECIMAL(6,6)), 4) AS DECIMAL(35,4))",
    ),
    "inch_to_millimeter": (
        "x DECIMAL(35,4)", "DECIMAL(35,4)",
        "CAST(round(CAST(x AS DECIMAL(31,4)) * CAST(25.4 AS DECIMAL(3,1)), 4) AS DECIMAL(35,4))",
    ),
    "salary_to_second_currency": (
        "salary DOUBLE", "BIGINT",
        "CAST(round(salary) AS BIGINT) * 30",
    ),
    "plus_one": ("x INT", "INT", "x + 1"),
}


def register_sql_functions(spark: SparkSession, names: list[str] | None = None) -> list[str]:
    """Register galley's SQL functions for this session; returns their names."""
    chosen = names or list(SQL_FUNCTIONS)
    for name in chosen:
        args, returns, body = SQL_FUNCTIONS[name]
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
    return chosen


# Functions kept in the analytics layer, by the declarations they share.
ANALYTICS_FUNCTIONS = {
    "fahrenheit_to_celsius_udf": SQL_FUNCTIONS["fahrenheit_to_celsius"],
    "inch_to_millimeter_udf": SQL_FUNCTIONS["inch_to_millimeter"],
    "salary_to_tl": ("salary BIGINT", "BIGINT", "salary * 30"),
}


def create_analytics_functions(spark: SparkSession) -> list[str]:
    """Store the conversions in the catalog, where every session finds them by
    their qualified names. Those that exist stay as they are."""
    spark.sql("CREATE DATABASE IF NOT EXISTS analytics")
    for name, (args, returns, body) in ANALYTICS_FUNCTIONS.items():
        spark.sql(f"CREATE FUNCTION IF NOT EXISTS analytics.{name}({args}) RETURNS {returns} RETURN {body}")
    return [f"analytics.{name}" for name in ANALYTICS_FUNCTIONS]


def register_python_function(spark: SparkSession, name: str, fn, return_type: str | T.DataType):
    """Register a user's Python function under ``name`` for SQL and
    DataFrame code. It runs as an Arrow-batched UDF (the slow path: prefer a
    SQL function when the body can be written in SQL)."""
    udf = F.udf(fn, return_type, useArrow=True)
    spark.udf.register(name, udf)
    return udf


def call_by_name(name: str, *cols: Column | str) -> Column:
    """Apply a registered function by its (possibly qualified) name."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])
