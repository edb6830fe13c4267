"""Relational building blocks shared by the pipelines."""

from galley.operators.current import distinct_rows, latest_per_key
from galley.operators.joins import join_with_suffix, normalize_names, union_distinct

__all__ = [
    "distinct_rows",
    "join_with_suffix",
    "latest_per_key",
    "normalize_names",
    "union_distinct",
]
