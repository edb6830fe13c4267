"""Readers of the ORDERS change sets that a refresh stores, and discarding what all have read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from galley.plans.incremental import CHANGES_SCHEMA, RefreshState
from galley.sources.store import path_exists, remove


def change_sets(state: RefreshState) -> list[dict]:
    """The records of all change sets ever written that hold rows, oldest first."""
    return [r for r in state.progress.records() if r["job"] == "orders" and r["step"] == "changes" and r["rows"]]


def delivery_year(change_set: dict) -> int:
    return int(change_set["batch"].partition("+")[0])


class ChangeReader:
    """Reads the change sets in order, at a position of its own that the progress log keeps."""

    def __init__(self, state: RefreshState, name: str):
        self.state, self.job = state, f"reader {name}"

    def unread(self, year: int | None = None) -> list[dict]:
        """Change sets of delivery years up to ``year`` that the reader has not used yet."""
        return [r for r in change_sets(self.state) if (year is None or delivery_year(r) <= year)
                and self.state.progress.find(self.job, r["batch"], "read") is None]

    def changes(self, year: int | None = None) -> DataFrame:
        """The old and new images of ORDERS rows in the unread change sets."""
        paths = [r["path"] for r in self.unread(year)]
        if not paths:
            return self.state.spark.createDataFrame([], CHANGES_SCHEMA)
        return self.state.spark.read.schema(CHANGES_SCHEMA).parquet(*paths)

    def read_until(self, year: int | None = None) -> None:
        """Move the position past the change sets up to ``year``, once their changes have been used."""
        for r in self.unread(year):
            self.state.progress.record(self.job, r["batch"], "read")


def clean_up(state: RefreshState, readers: list[str]) -> DataFrame:
    """Discard change sets that the metrics hop and all named readers have used, and
    lists of waiting order lines that a later one replaces.

    Only folders that ``state`` itself has written are removed. One row per change
    set: its rows when written, how many readers have yet to use it, and its rows
    still stored."""
    log, spark = state.progress, state.spark
    unread = {name: {r["batch"] for r in ChangeReader(state, name).unread()} for name in readers}
    waiting = [r["path"] for r in log.records() if r["job"] == "orders" and r["step"] == "waiting"]
    for path in {*waiting} - {*waiting[-1:]}:
        if path in state.made:
            remove(spark, path)
    rows = []
    for r in change_sets(state):
        missing = sum(r["batch"] in batches for batches in unread.values()) + (log.find("metrics", r["batch"], "done") is None)
        if not missing and r["path"] in state.made:
            remove(spark, r["path"])
        left = spark.read.schema(CHANGES_SCHEMA).parquet(r["path"]).count() if path_exists(spark, r["path"]) else 0
        rows.append((delivery_year(r), r["rows"], missing, left))
    return spark.createDataFrame(rows, "delivery_year int, change_rows long, unread_by int, stored_rows long")
