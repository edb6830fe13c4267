"""Maintaining month-partitioned keyed tables from saved change sets.

Two kinds of maintenance share one restartable protocol:

* ``apply_keyed_changes`` - upsert and delete rows by key from a change set;
* ``replace_groups`` - replace whole groups (rows sharing a group key) with
  freshly computed rows, dropping groups that no longer have any.

Both write the complete new content of every touched month, which then takes
the old one's place in one step. A rerun after that step does nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.operators.changes import ACTION, apply_changes
from galley.sources.store import MonthlyTable, ProgressLog, month_key

Hook = Callable[[str, str], None]
# Keys that are sent whole to every task; more of them are joined by a shuffle.
FEW_ROWS = 2_000_000


def no_hook(step: str, batch: str) -> None:
    return None


def known_size(df: DataFrame, cached: list[DataFrame]) -> DataFrame:
    """``df``, computed and listed in ``cached`` for the caller to release.

    Few keys are marked for a broadcast. The large table that they are looked up in
    then stays where it is, which Spark's estimates before a run seldom allow."""
    df = df.persist()
    cached.append(df)
    return F.broadcast(df) if df.count() <= FEW_ROWS else df


@contextmanager
def released() -> Iterator[list[DataFrame]]:
    """A list of cached frames, which are released at the end."""
    cached: list[DataFrame] = []
    try:
        yield cached
    finally:
        for df in cached:
            df.unpersist()


def save_changes(spark: SparkSession, log: ProgressLog, job: str, bid: str,
                 compute: Callable[[], DataFrame], folder: str, schema: T.StructType,
                 on_step: Hook = no_hook) -> dict:
    """Write a batch's change set once; its record holds path and row count."""
    saved = log.find(job, bid, "changes")
    if saved is not None:
        return saved
    compute().write.parquet(folder)
    rows = spark.read.schema(schema).parquet(folder).count()
    log.record(job, bid, "changes", folder, rows)
    on_step(f"{job}_changes_saved", bid)
    return log.find(job, bid, "changes")


def touched_months(df: DataFrame, date_col: Column | str) -> list[int | None]:
    """Distinct month partitions of ``df`` (a calendar-bounded, small list)."""
    return [r[0] for r in df.select(month_key(date_col).alias("m")).distinct().collect()]


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lk].eqNullSafe(right[rk]) for lk, rk in keys])


def apply_keyed_changes(table: MonthlyTable, bid: str, key: str, changes: DataFrame, on_step: Hook = no_hook) -> None:
    """Apply a saved change set (old and new images) to a keyed table.

    Only rows with an old image are in the table, so new keys are not looked up."""
    if table.log.find(table.job, bid, "published"):
        return
    months = touched_months(changes, table.date)
    with released() as cached:
        old = known_size(changes.where(F.col(ACTION) == "DELETE").select(key), cached)
        table.replace(bid, months, lambda: apply_changes(table.rows(months), changes, [key], old), on_step)


def replace_groups(table: MonthlyTable, bid: str, group_keys: list[str], touched: DataFrame,
                   fresh: Callable[[], DataFrame], on_step: Hook = no_hook) -> None:
    """Replace the ``touched`` groups (null-safe keys) with ``fresh()`` rows;
    a touched group without fresh rows disappears."""
    months = touched_months(touched, table.date)

    def merged() -> DataFrame:
        current = table.rows(months)
        same = null_safe_match(current, touched, [(k, k) for k in group_keys])
        return current.join(touched, same, "left_anti").unionByName(fresh().select(*table.schema.names))

    table.replace(bid, months, merged, on_step)
