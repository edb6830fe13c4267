"""Net row changes of a keyed table between two snapshots.

A change row is the payload of a row plus ``_change_action`` ('INSERT' or
'DELETE') and ``_change_is_update`` (true on both halves of an update, which
is a DELETE of the old row and an INSERT of the new one). Changes are net: a
key whose row is equal in both snapshots yields nothing.

The diff is one full outer join on the key, so each snapshot is shuffled
once by key and no key's rows ever need to meet rows of another key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_change_action"
IS_UPDATE = "_change_is_update"
CHANGE_COLUMNS = [ACTION, IS_UPDATE]


def _all_equal_null_safe(a: str, b: str, columns: list[str]) -> Column:
    terms = [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns]
    return reduce(lambda x, y: x & y, terms, F.lit(True))


def keyed_changes(old: DataFrame, new: DataFrame, keys: list[str],
                  compare: list[str] | None = None) -> DataFrame:
    """Changes turning ``old`` into ``new``; each key is unique per snapshot.

    ``compare`` names the payload columns that decide whether a row changed
    (default: every non-key column); all columns of ``new`` are output.
    """
    columns = new.columns
    payload = [c for c in columns if c not in keys]
    compare = payload if compare is None else compare
    o = old.select(*keys, F.struct(*columns).alias("_old"))
    n = new.select(*keys, F.struct(*columns).alias("_new"))
    return changes_of_pairs(o.join(n, keys, "full_outer"), columns, compare)


def changes_of_pairs(pairs: DataFrame, columns: list[str], compare: list[str]) -> DataFrame:
    """Changes of rows that stand side by side, as structs ``_old`` and ``_new`` of
    ``columns``; null where a snapshot lacks the key."""
    has_old, has_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    changed = has_old & has_new & ~_all_equal_null_safe("_old", "_new", compare)
    delete = F.when(has_old & (~has_new | changed),
                    F.struct(F.col("_old").alias("row"), F.lit("DELETE").alias("action")))
    insert = F.when(has_new & (~has_old | changed),
                    F.struct(F.col("_new").alias("row"), F.lit("INSERT").alias("action")))
    entries = F.filter(F.array(delete, insert), lambda e: e.isNotNull())
    return (pairs.select(F.explode(entries).alias("_c"), changed.alias(IS_UPDATE))
                 .select(*[F.col(f"_c.row.{c}").alias(c) for c in columns],
                         F.col("_c.action").alias(ACTION), IS_UPDATE))


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str], replaced: DataFrame | None = None) -> DataFrame:
    """``table`` with the changes applied: changed keys lose their old row and
    get their INSERT image (if any). Applying twice gives the same result, unless
    ``replaced`` names the only keys whose rows are in the table now."""
    touched = changes.select(*keys).distinct() if replaced is None else replaced
    kept = table.join(touched, keys, "left_anti")
    inserted = changes.where(F.col(ACTION) == "INSERT").select(*table.columns)
    return kept.unionByName(inserted)
