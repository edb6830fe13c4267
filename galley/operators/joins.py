"""Joins with right-hand suffixes, name normalization and set union."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_with_suffix(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                     suffix: str, how: str = "inner") -> DataFrame:
    """Equi-join ``left`` and ``right`` on column pairs; right-hand names that
    clash with left-hand names (case-insensitively) get ``suffix``, so a bare
    name always means the left-most table that has it."""
    left_names = {c.lower() for c in left.columns}
    renames = {c: f"{c}{suffix}" for c in right.columns if c.lower() in left_names}
    r = right.withColumnsRenamed(renames)
    cond: Column | None = None
    for lcol, rcol in on:
        term = left[lcol] == r[renames.get(rcol, rcol)]
        cond = term if cond is None else cond & term
    return left.join(r, cond, how)


def normalize_names(df: DataFrame, upper: bool = True) -> DataFrame:
    """Rename every column to upper (or lower) case in one projection."""
    return df.toDF(*[c.upper() if upper else c.lower() for c in df.columns])


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by position, keeping each distinct row once (null equals null)."""
    return a.union(b).distinct()
