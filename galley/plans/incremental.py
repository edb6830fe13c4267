"""Incremental refresh: deliveries -> ORDERS -> DAILY_CITY_METRICS.

Order deliveries arrive in yearly folders; the delivery ``year`` is the
change position. A batch is a range of delivery years (lo, hi]; rows that come to
these years later are a further batch. Two hops run per batch, in order:

* **orders hop** - the flattened view's changes for the batch are computed
  only for the order lines the batch can affect (lines it delivers, and lines
  of orders whose header it delivers), diffed against the stored ORDERS rows
  of those lines, saved as the batch's change set, and upserted into ORDERS.
* **metrics hop** - the (date, city, country) groups touched by the old or
  new image of a changed ORDERS row are recomputed from all of ORDERS (or, in
  ``delta`` mode, from the change rows alone) with that day's weather, and
  replace those groups in DAILY_CITY_METRICS; emptied groups are removed.

A hop with nothing pending writes nothing. Every step that writes records
itself in a progress log only after its write has committed, and writes go
to a fresh folder per attempt, so a stop at any point is repaired by running
again with the same inputs: finished steps are skipped and saved change sets
are reused. The change set of a
batch is saved *before* ORDERS is touched, so a retry never diffs against an
already-updated ORDERS and loses the batch's changes.

Tables are stored by month. A batch writes the months it touches anew, and they
take the place of the old ones in one step.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.functions.stamps import stamp
from galley.operators.changes import ACTION, IS_UPDATE, changes_of_pairs, keyed_changes
from galley.operators.maintain import (
    apply_keyed_changes,
    known_size,
    no_hook,
    null_safe_match,
    released,
    replace_groups,
    save_changes,
    touched_months,
)
from galley.operators.upsert import reject_duplicate_keys
from galley.plans.flattened import (
    VIEW_COLUMNS,
    VIEW_HEADER_COLUMNS,
    VIEW_KEY,
    VIEW_LINE_COLUMNS,
    current_order_headers,
    current_order_lines,
    describe,
    flatten,
    line_versions,
    pos_flattened,
)
from galley.plans.metrics import METRIC_KEYS, attach_weather, sales_by_group
from galley.plans.weather import daily_city_weather
from galley.schemas import METRICS_SCHEMA, ORDERS_SCHEMA
from galley.session import with_cached_plan_coalescing
from galley.sources.raw_schemas import expected_struct
from galley.sources.store import MonthlyTable, ProgressLog, fresh_folder

STAMP = "META_UPDATED_AT"
# Current order lines whose order has no header yet, as delivered.
WAITING_SCHEMA = expected_struct("order_detail")
CHANGES_SCHEMA = T.StructType(list(ORDERS_SCHEMA.fields) + [
    T.StructField(ACTION, T.StringType()), T.StructField(IS_UPDATE, T.BooleanType())])


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a refresh at a chosen point."""


@dataclass
class Sources:
    """The delivered order tables and the static dimension and weather tables."""
    order_detail: DataFrame
    order_header: DataFrame
    truck: DataFrame
    franchise: DataFrame
    locations: DataFrame
    menu: DataFrame
    history_day: DataFrame
    postal_codes: DataFrame
    country: DataFrame


class RefreshState:
    """Where a refresh keeps its tables, change sets, staging and progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.progress = ProgressLog(spark, f"{self.root}/progress")
        # Folders written by this object, the only ones that a clean-up removes.
        self.made: set[str] = set()
        self.orders_table = MonthlyTable(self.progress, "orders", f"{self.root}/harmonized/orders", ORDERS_SCHEMA,
                                         "ORDER_TS_DATE")
        self.metrics_table = MonthlyTable(self.progress, "metrics", f"{self.root}/analytics/daily_city_metrics",
                                          METRICS_SCHEMA, "DATE")

    def orders(self) -> DataFrame:
        return self.orders_table.rows()

    def metrics(self) -> DataFrame:
        return self.metrics_table.rows()

    def orders_of(self, ids: DataFrame, cached: list[DataFrame] | None = None) -> DataFrame:
        """Stored ORDERS rows of the lines in ``ids`` (``order_detail_id``). Their
        months are looked up first, so that only these are read in full.

        With ``cached``, the ids that ORDERS has are kept there for the caller to release."""
        ids = ids.select(F.col("order_detail_id").alias(VIEW_KEY))
        places = self.orders().select(VIEW_KEY, "ORDER_TS_DATE").join(ids, VIEW_KEY, "left_semi")
        if cached is not None:
            places = known_size(places, cached)
            ids = places.select(VIEW_KEY)
        return self.orders_table.rows(touched_months(places, "ORDER_TS_DATE")).join(ids, VIEW_KEY, "left_semi")

    def folder(self, kind: str, job: str, batch: str) -> str:
        path = fresh_folder(f"{self.root}/{kind}/{job}", f"batch={batch}")
        self.made.add(path)
        return path


def _years(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("year") > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("year") <= F.lit(hi))
    return df.where(cond)


def affected_line_ids(all_detail: DataFrame, delta_detail: DataFrame,
                      delta_header: DataFrame) -> DataFrame:
    """Line ids whose view row can change when a delivery arrives: the lines
    it delivers, and the already delivered lines of orders whose header it
    delivers (a line waiting for its header joins once the header comes)."""
    delivered = delta_detail.select("order_detail_id")
    new_orders = delta_header.select("order_id").distinct()
    waiting = (all_detail.select("order_detail_id", "order_id")
               .join(new_orders, "order_id", "left_semi").select("order_detail_id"))
    return delivered.union(waiting).distinct()


def _snapshot(src: Sources, year: int | None) -> Sources:
    return replace(src, order_detail=_years(src.order_detail, None, year),
                   order_header=_years(src.order_header, None, year))


def view_for_lines(src: Sources, line_ids: DataFrame, snapshot: int | None,
                   cached: list[DataFrame] | None = None) -> DataFrame:
    """Flattened view rows, over deliveries up to ``snapshot``, of the given lines.

    The current versions of the lines feed both the header lookup and the
    view; when ``cached`` is given they are persisted once (and listed there
    for the caller to release) instead of being recomputed."""
    src = _snapshot(src, snapshot)
    lines = current_order_lines(src.order_detail.join(line_ids, "order_detail_id", "left_semi"))
    if cached is not None:
        lines = lines.persist()
        cached.append(lines)
    headers = current_order_headers(src.order_header.select("order_id", *VIEW_HEADER_COLUMNS)
                                    .join(lines.select("order_id").distinct(), "order_id",
                                          "left_semi"))
    return flatten(lines, headers, src.truck, src.franchise, src.locations, src.menu)


def view_changes(src: Sources, old_year: int | None, new_year: int | None, by_delivery: bool = False) -> DataFrame:
    """Net changes of the flattened view between deliveries up to ``old_year``
    (None: no old snapshot, every row is an insert) and up to ``new_year``.

    With ``by_delivery``, the net changes that each delivery year on the way
    brings, with the year as ``_delivery``.

    Lines and headers are read and joined once. A version of a line is in a
    snapshot if it is current there and its header has been delivered. Versions
    in both snapshots are no change.
    """
    if by_delivery:
        changes = _changes_by_delivery(_snapshot(src, new_year))
        return changes if old_year is None else changes.where(F.col("_delivery") > old_year)
    columns = ["order_detail_id", "order_id", "menu_item_id", "line_number", "quantity", "unit_price", "price"]
    version = lambda row, old, new: F.struct(row.alias("line"), F.lit(old).alias("_in_old"), F.lit(new).alias("_in_new"))
    old, new = F.col("_old"), F.col("_new")
    versions = F.when(old.eqNullSafe(new), F.array(version(new, True, True))).when(
        old.isNull(), F.array(version(new, False, True))).otherwise(
        F.array(version(old, True, False), version(new, False, True)))
    lines = (line_versions(src.order_detail, old_year, new_year, columns)
             .select(F.explode(versions).alias("v")).select("v.line.*", "v._in_old", "v._in_new"))
    headers = (_years(src.order_header, None, new_year).groupBy("order_id", *VIEW_HEADER_COLUMNS)
               .agg(F.min("year").alias("_since")))
    view = flatten(lines, headers, src.truck, src.franchise, src.locations, src.menu, ["_in_old", "_in_new", "_since"])
    known = F.lit(False) if old_year is None else F.col("_since") <= old_year
    changed = view.withColumn("_in_old", F.col("_in_old") & known).where("_in_old != _in_new")
    both = F.count(F.lit(1)).over(Window.partitionBy(VIEW_KEY)) > 1
    return changed.select(*VIEW_COLUMNS, F.when(F.col("_in_new"), "INSERT").otherwise("DELETE").alias(ACTION),
                          both.alias(IS_UPDATE))


def _changes_by_delivery(src: Sources) -> DataFrame:
    """The changes that each delivery year brings to the flattened view.

    Every line and header is read once, however many years there are. A version of
    a line is in the view from the year that has both it and its header, until the
    year of the next version that differs.
    """
    row, by_year = F.struct(*VIEW_LINE_COLUMNS), Window.partitionBy("order_detail_id").orderBy("year")
    lines = (src.order_detail.select(*VIEW_LINE_COLUMNS, "year").withColumn("_before", F.lag(row).over(by_year))
             .where(~row.eqNullSafe(F.col("_before"))).withColumn("_until", F.lead("year").over(by_year)))
    headers = src.order_header.groupBy("order_id", *VIEW_HEADER_COLUMNS).agg(F.min("year").alias("_since"))
    view = flatten(lines, headers, src.truck, src.franchise, src.locations, src.menu, ["year", "_until", "_since"])
    change = lambda year, action: F.struct(year.alias("_delivery"), F.lit(action).alias(ACTION))
    start, end = F.greatest("year", "_since"), F.col("_until")
    changes = F.when(end.isNull(), F.array(change(start, "INSERT"))).when(
        start < end, F.array(change(start, "INSERT"), change(end, "DELETE")))
    both = F.count(F.lit(1)).over(Window.partitionBy(VIEW_KEY, "_delivery")) > 1
    return (view.select(*VIEW_COLUMNS, F.explode(changes).alias("_c")).select(*VIEW_COLUMNS, "_c.*")
                .withColumn(IS_UPDATE, both))


class ViewReader:
    """Reads each change of the flattened view once.

    The position is the number of order rows that each delivery year held at the
    last read, and the keys of these rows. Years with more rows now have news,
    even if the reader is past them: their changes are found by comparing the view
    over the rows known then with the view over all rows.

    Changes are written to a folder of their own before the position moves past
    them. A reader that stops between the two gets the same changes again.
    """

    def __init__(self, spark: SparkSession, path: str, start: int | None = None):
        self.spark, self.path, self.start = spark, path.rstrip("/"), start
        self.log = ProgressLog(spark, f"{self.path}/progress")

    def position(self) -> int | None:
        """The last delivery year read; None before a first read of everything."""
        read = self.log.records()
        return int(read[-1]["batch"]) if read else self.start

    def read(self, src: Sources, year: int) -> DataFrame:
        """The net changes since the last read, up to ``year`` or the position, whichever is later."""
        position = self.position()
        year = year if position is None else max(year, position)
        now = _snapshot(src, year)
        rows = {str(y): n for y, n in now.order_detail.select("year").union(now.order_header.select("year"))
                .groupBy("year").count().collect()}
        last = self.log.records()[-1] if self.log.records() else None
        grown = last is not None and any(
            n != last["counts"].get(y, 0) for y, n in rows.items() if int(y) <= position)
        if grown:
            known = lambda df, name, keys: df.join(
                self.spark.read.parquet(*[f"{r['path']}/{name}" for r in self.log.records()]), keys, "left_semi")
            before = replace(now, order_detail=known(now.order_detail, "lines", ["order_detail_id", "year"]),
                             order_header=known(now.order_header, "headers", ["order_id", "year"]))
            views = [pos_flattened(s.order_detail, s.order_header, s.truck, s.franchise, s.locations, s.menu)
                     for s in (before, now)]
            changes = keyed_changes(*views, [VIEW_KEY])
        else:
            changes = view_changes(src, position, year)
            if position is not None and year <= position:
                changes = changes.limit(0)
        path = fresh_folder(self.path, "changes")
        changes.write.parquet(f"{path}/changes")
        if last is None or rows != last["counts"]:
            new = _years(now.order_detail, None if grown or last is None else position, year)
            new.select("order_detail_id", "year").write.parquet(f"{path}/lines")
            new = _years(now.order_header, None if grown or last is None else position, year)
            new.select("order_id", "year").write.parquet(f"{path}/headers")
            self.log.record("view", str(year), "read", path, counts=rows)
        return self.spark.read.schema(changes.schema).parquet(f"{path}/changes")


Hook = Callable[[str, str], None]


@with_cached_plan_coalescing
def save_view_changes(spark: SparkSession, state: RefreshState, src: Sources,
                      delta_detail: DataFrame, delta_header: DataFrame, bid: str,
                      as_of: dt.datetime | None, on_step: Hook = no_hook) -> dict:
    """Compute and save the ORDERS change set of one delivery (once).

    ``src`` holds every delivered row up to and including this delivery and
    the deltas hold the delivery's own rows. The view is recomputed only for
    the lines the delivery can affect and compared with the stored ORDERS
    rows of those lines. The change set is written before ORDERS is touched,
    so a retry reuses it instead of diffing against an updated ORDERS."""
    cached: list[DataFrame] = []
    first_load = not state.orders_table.exists()

    def compute() -> DataFrame:
        if first_load:
            # Nothing stored yet: every view row is an insert, no diff needed.
            view = pos_flattened(src.order_detail, src.order_header, src.truck, src.franchise,
                                 src.locations, src.menu)
            return (view.withColumn(STAMP, stamp(as_of)).select(*ORDERS_SCHEMA.names)
                        .withColumn(ACTION, F.lit("INSERT"))
                        .withColumn(IS_UPDATE, F.lit(False)))
        ids = affected_line_ids(src.order_detail, delta_detail, delta_header).persist()
        cached.append(ids)
        new = view_for_lines(src, ids, None, cached).withColumn(STAMP, stamp(as_of))
        return _orders_changes(state, ids, new, cached)

    try:
        return save_changes(spark, state.progress, "orders", bid, compute,
                            state.folder("changes", "orders", bid), CHANGES_SCHEMA, on_step)
    finally:
        for df in cached:
            df.unpersist()


def _orders_changes(state: RefreshState, ids: DataFrame, new: DataFrame, cached: list[DataFrame]) -> DataFrame:
    """Changes that turn the stored ORDERS rows of the lines ``ids`` into ``new``."""
    return keyed_changes(state.orders_of(ids, cached), new.select(*ORDERS_SCHEMA.names), [VIEW_KEY],
                         compare=[c for c in VIEW_COLUMNS if c != VIEW_KEY])


def _record_changes(state: RefreshState, bid: str, path: str) -> None:
    """Record a written change set, unless it holds two different rows for one
    line: then it raises, ORDERS stays as it is and the batch stays pending."""
    changes = state.spark.read.schema(CHANGES_SCHEMA).parquet(path)
    inserts = changes.where(F.col(ACTION) == "INSERT").drop(ACTION, IS_UPDATE)
    repeated = inserts.groupBy(VIEW_KEY).count().where("count > 1").select(VIEW_KEY)
    if not repeated.isEmpty():
        reject_duplicate_keys(inserts.join(repeated, VIEW_KEY, "left_semi"), [VIEW_KEY])
    state.progress.record("orders", bid, "changes", path, changes.count())


@with_cached_plan_coalescing
def publish_orders(spark: SparkSession, state: RefreshState, bid: str,
                   on_step: Hook = no_hook) -> int:
    """Upsert the saved change set of batch ``bid`` into ORDERS (once)."""
    log = state.progress
    done = log.find("orders", bid, "done")
    if done:
        return int(done["rows"] or 0)
    saved = log.find("orders", bid, "changes")
    rows = int(saved["rows"])
    if rows > 0:
        changes = spark.read.schema(CHANGES_SCHEMA).parquet(saved["path"])
        apply_keyed_changes(state.orders_table, bid, VIEW_KEY, changes, on_step)
    log.record("orders", bid, "done", rows=rows)
    return rows


def _previous_waiting(state: RefreshState, bid: str) -> dict | None:
    """The waiting-lines record of the latest other batch, if any."""
    found = [r for r in state.progress.records()
             if r["job"] == "orders" and r["step"] == "waiting" and r["batch"] != bid]
    return found[-1] if found else None


def _with_stamp_and_inserts(view: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    return (view.withColumn(STAMP, stamp(as_of)).select(*ORDERS_SCHEMA.names)
                .withColumn(ACTION, F.lit("INSERT")).withColumn(IS_UPDATE, F.lit(False)))


def _with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """All lines, with the columns of their header; ``_has_header`` is null if it has not come."""
    return lines.join(headers.select("order_id", *VIEW_HEADER_COLUMNS, F.lit(True).alias("_has_header")), "order_id", "left")


@with_cached_plan_coalescing
def save_delivery_changes(spark: SparkSession, state: RefreshState, src: Sources,
                          delta_detail: DataFrame, delta_header: DataFrame, bid: str,
                          as_of: dt.datetime | None, ascending: bool,
                          on_step: Hook = no_hook, old_dims: dict[str, DataFrame] | None = None) -> dict:
    """Compute and save, once, a delivery's ORDERS change set and the lines
    left waiting for their header.

    ``src`` holds the deliveries up to and including this one. Three cases:

    * first load (nothing stored yet): every view row is an insert;
    * ascending delivery (newer than everything applied): its own rows are
      the current versions of the lines it delivers, and the only older lines
      it can change are those waiting for a header it brings, which are kept
      in the small waiting table. The order-line history is not read at all;
      headers are looked up in history only for late lines of older orders;
    * otherwise (a replay or an out-of-order delivery): the affected lines are
      recomputed from all delivered rows, and the waiting table is rebuilt.

    New versions of the dimension rows in ``old_dims`` change the other lines, too.

    Both outputs are written to fresh folders before ORDERS is touched and
    recorded together, so a retry reuses them."""
    log = state.progress
    saved = log.find("orders", bid, "changes")
    if saved is not None:
        return saved
    previous = _previous_waiting(state, bid)
    dims = (src.truck, src.franchise, src.locations, src.menu)
    with released() as cached:
        def keep(df: DataFrame) -> DataFrame:
            cached.append(df.persist())
            return df

        if previous is None and not state.orders_table.exists():
            lines = keep(_with_headers(current_order_lines(src.order_detail),
                                       current_order_headers(src.order_header, VIEW_HEADER_COLUMNS)))
            changes = _with_stamp_and_inserts(describe(lines.where("_has_header"), *dims), as_of)
            waiting = lines.where("_has_header is null")
        elif ascending and previous is not None:
            waited = spark.read.schema(WAITING_SCHEMA).parquet(previous["path"])
            # Few lines wait. The delivery is searched for them where it lies, not shuffled to meet them.
            keys = known_size(waited.select("order_detail_id", "order_id"), cached)
            found = lambda df, key: known_size(df.select(key).join(keys.select(key), key, "left_semi").distinct(), cached)
            new_orders, again = found(delta_header, "order_id"), found(delta_detail, "order_detail_id")
            still = waited.join(again, "order_detail_id", "left_anti")
            woken = still.join(new_orders, "order_id", "left_semi")
            lines = keep(current_order_lines(delta_detail).unionByName(woken))
            ids = known_size(lines.select("order_detail_id"), cached)
            older = known_size(lines.select("order_id").distinct()
                                    .join(delta_header.select("order_id"), "order_id", "left_anti"), cached)
            headers = delta_header.select("order_id", *VIEW_HEADER_COLUMNS).unionByName(
                src.order_header.select("order_id", *VIEW_HEADER_COLUMNS)
                   .join(older, "order_id", "left_semi")).repartition("order_id").distinct()
            lines = keep(_with_headers(lines, headers))
            sold = lines.where("_has_header")
            # Few delivered lines are corrections. Only these are compared with ORDERS.
            known = known_size(state.orders().select(F.col(VIEW_KEY).alias("order_detail_id"))
                                    .join(ids, "order_detail_id", "left_semi"), cached)
            new = describe(sold.join(known, "order_detail_id", "left_semi"), *dims).withColumn(STAMP, stamp(as_of))
            changes = _with_stamp_and_inserts(
                describe(sold.join(known, "order_detail_id", "left_anti"), *dims), as_of).unionByName(
                _orders_changes(state, known, new, cached))
            if old_dims:
                changes = changes.unionByName(_dimension_changes(state, src, old_dims, as_of, cached, ids, known))
            waiting = (still.join(new_orders, "order_id", "left_anti")
                            .unionByName(lines.where("_has_header is null").select(*waited.columns)))
        else:
            ids = known_size(affected_line_ids(src.order_detail, delta_detail, delta_header), cached)
            new = view_for_lines(src, ids, None, cached).withColumn(STAMP, stamp(as_of))
            changes = _orders_changes(state, ids, new, cached)
            if old_dims:
                changes = changes.unionByName(_dimension_changes(state, src, old_dims, as_of, cached, ids, ids))
            waiting = current_order_lines(src.order_detail).join(
                current_order_headers(src.order_header, []), "order_id", "left_anti")
        waiting_path = state.folder("waiting", "orders", bid)
        waiting.select(*WAITING_SCHEMA.names).write.parquet(waiting_path)
        changes_path = state.folder("changes", "orders", bid)
        changes.write.parquet(changes_path, compression="zstd")
    log.record("orders", bid, "waiting", waiting_path)
    _record_changes(state, bid, changes_path)
    on_step("orders_changes_saved", bid)
    return log.find("orders", bid, "changes")


def batches_of(log: ProgressLog, name: str) -> list[str]:
    """Batches begun under ``name``, in order: the first one, then ``name+1``
    and so on for rows that came to its years after it had been applied."""
    own = re.compile(rf"{re.escape(name)}(\+\d+)?")
    return list(dict.fromkeys(r["batch"] for r in log.records()
                              if r["job"] == "orders" and own.fullmatch(r["batch"])))


@with_cached_plan_coalescing
def orders_hop(spark: SparkSession, src: Sources, state: RefreshState, lo: int | None, hi: int,
               as_of: dt.datetime | None = None, on_step: Hook = no_hook,
               old_dims: dict[str, DataFrame] | None = None) -> int:
    """Bring ORDERS up to deliveries (lo, hi]; returns the number of change rows.

    ``old_dims`` holds the dimension tables of ``src`` as they were before this
    batch, for those that have changed.

    Delivered files are never taken back, so years that hold another number of
    rows than a batch found there have news. These become a batch of their own,
    after any unfinished one. It compares the years' lines with ORDERS, and only
    differences are written."""
    log, scope = state.progress, f"delivered after {lo}"
    delivered = _years(src.order_detail.select("year").union(src.order_header.select("year")), lo, hi).count()
    begun = batches_of(log, str(hi))
    pending = [bid for bid in begun if log.find("orders", bid, "done") is None]
    seen = log.find("orders", begun[-1], scope) if begun else None
    if seen is None or seen["rows"] != delivered:
        pending.append(f"{hi}+{len(begun)}" if begun else str(hi))
        log.record("orders", pending[-1], scope, rows=delivered)
    return sum(_apply_delivery(spark, src, state, lo, hi, bid, as_of, on_step, old_dims) for bid in pending)


def _apply_delivery(spark: SparkSession, src: Sources, state: RefreshState, lo: int | None, hi: int,
                    bid: str, as_of: dt.datetime | None, on_step: Hook,
                    old_dims: dict[str, DataFrame] | None) -> int:
    applied = [int(r["batch"]) for r in state.progress.records()
               if r["job"] == "orders" and r["step"] == "done" and r["batch"].isdigit()]
    snapshot = max([hi] + applied)
    ascending = lo is not None and bool(applied) and max(applied) <= lo < hi
    save_delivery_changes(spark, state, _snapshot(src, snapshot), _years(src.order_detail, lo, hi),
                          _years(src.order_header, lo, hi), bid, as_of, ascending, on_step, old_dims)
    return publish_orders(spark, state, bid, on_step)


def touched_groups(changes: DataFrame) -> DataFrame:
    """(DATE, CITY_NAME, COUNTRY_DESC) of every old and new image."""
    return changes.select(F.col("ORDER_TS_DATE").alias("DATE"),
                          F.col("PRIMARY_CITY").alias("CITY_NAME"),
                          F.col("COUNTRY").alias("COUNTRY_DESC")).distinct()


def orders_in_groups(orders: DataFrame, touched: DataFrame) -> DataFrame:
    """ORDERS rows of the touched groups (null-safe keys)."""
    return orders.join(touched, null_safe_match(orders, touched, [
        ("ORDER_TS_DATE", "DATE"), ("PRIMARY_CITY", "CITY_NAME"), ("COUNTRY", "COUNTRY_DESC")]),
        "left_semi")


@with_cached_plan_coalescing
def metrics_hop(spark: SparkSession, src: Sources, state: RefreshState, hi: int | str,
                as_of: dt.datetime | None = None, mode: str = "recompute",
                on_step: Hook = no_hook) -> int:
    """Refresh the metric groups touched by batch ``hi``'s ORDERS changes, those
    of late rows included; returns the number of change rows."""
    if mode not in ("recompute", "delta"):
        raise ValueError(f"unknown mode {mode!r}")
    return sum(_refresh_metrics(spark, src, state, bid, as_of, mode, on_step)
               for bid in batches_of(state.progress, str(hi)) or [str(hi)])


def _refresh_metrics(spark: SparkSession, src: Sources, state: RefreshState, bid: str,
                     as_of: dt.datetime | None, mode: str, on_step: Hook) -> int:
    log = state.progress
    done = log.find("metrics", bid, "done")
    if done:
        return int(done["rows"] or 0)
    if log.find("orders", bid, "done") is None:
        raise RuntimeError(f"the orders hop of batch {bid} has not finished")
    saved = log.find("orders", bid, "changes")
    rows = int(saved["rows"])
    if rows > 0:
        changes = spark.read.schema(CHANGES_SCHEMA).parquet(saved["path"])
        with released() as cached:
            touched = known_size(touched_groups(changes), cached)

            def fresh() -> DataFrame:
                # A group's rows share its date, so only the touched months of
                # ORDERS are read (partition pruning), not the whole table.
                if mode == "recompute":
                    basis = orders_in_groups(state.orders_table.rows(touched_months(touched, "DATE")), touched)
                else:
                    basis = changes
                dates = touched.select("DATE").where(F.col("DATE").isNotNull())
                weather = daily_city_weather(src.history_day, src.postal_codes, src.country, dates)
                return attach_weather(sales_by_group(basis), weather).withColumn(STAMP, stamp(as_of))

            replace_groups(state.metrics_table, bid, METRIC_KEYS, touched, fresh, on_step)
        _record_groups(state, bid, changes)
    log.record("metrics", bid, "done", rows=rows)
    return rows


def _record_groups(state: RefreshState, bid: str, changes: DataFrame) -> None:
    """Log what became of each metric group that the batch touched, and how many change rows it has."""
    groups = changes.groupBy(F.col("ORDER_TS_DATE").alias("DATE"), F.col("PRIMARY_CITY").alias("CITY_NAME"),
                             F.col("COUNTRY").alias("COUNTRY_DESC")).agg(F.count("*").alias("change_rows"))
    stored = state.metrics_table.rows(touched_months(groups, "DATE")).select(*METRIC_KEYS, F.lit(True).alias("stored"))
    outcome = groups.join(stored, null_safe_match(groups, stored, [(k, k) for k in METRIC_KEYS]), "left").select(
        *[groups[k] for k in METRIC_KEYS], "change_rows", F.when(F.col("stored"), "written").otherwise("removed").alias("action"))
    path = state.folder("groups", "metrics", bid)
    outcome.write.parquet(path)
    state.progress.record("metrics", bid, "groups", path)


def refresh_status(state: RefreshState) -> DataFrame:
    """What each batch did, as its hops have logged it.

    One row per delivery year for the orders hop, and one per metric group that
    the metrics hop wrote or removed; a hop that touched nothing or has not
    finished has one row without group. Later batches of a year, which bring rows
    that came late to it, are added to the first.
    """
    log, spark = state.progress, state.spark
    schema = "delivery_year int, hop string, batch int, finished boolean, change_rows long"
    hops, groups = [], []
    begun = dict.fromkeys(r["batch"] for r in log.records() if r["job"] == "orders")
    for number, bid in enumerate(begun):
        year = int(bid.partition("+")[0])
        for job, hop in (("orders", "orders"), ("metrics", "daily_city_metrics")):
            done = log.find(job, bid, "done")
            written = log.find(job, bid, "groups") if done else None
            if written:
                groups.append(spark.read.parquet(written["path"]).select(
                    F.lit(year).alias("delivery_year"), F.lit(hop).alias("hop"), F.lit(number).alias("batch"),
                    F.lit(True).alias("finished"), "change_rows", *METRIC_KEYS, "action"))
            else:
                hops.append((year, hop, number, done is not None, int(done["rows"]) if done and job == "orders" else 0))
    found = spark.createDataFrame(hops, schema)
    for rows in groups:
        found = found.unionByName(rows, allowMissingColumns=True)
    if not groups:
        found = found.selectExpr("*", "date(null) DATE", "string(null) CITY_NAME", "string(null) COUNTRY_DESC", "string(null) action")
    return (found.groupBy("delivery_year", "hop", F.col("DATE").alias("date"), F.col("CITY_NAME").alias("city_name"),
                          F.col("COUNTRY_DESC").alias("country_desc"))
                 .agg(F.min("finished").alias("finished"), F.sum("change_rows").alias("change_rows"),
                      F.max_by("action", "batch").alias("action")))


def delivery_years(src: Sources) -> list[int]:
    """The delivery folders present in the order tables, ascending."""
    years = (src.order_detail.select("year").union(src.order_header.select("year"))
             .where(F.col("year").isNotNull()).distinct().collect())
    return sorted(r[0] for r in years)


def yearly_batches(years: list[int]) -> list[tuple[int | None, int]]:
    """One batch per delivery year: (previous year, year]."""
    out, lo = [], None
    for y in years:
        out.append((lo, y))
        lo = y
    return out


@with_cached_plan_coalescing
def refresh(spark: SparkSession, src: Sources, state: RefreshState,
            batches: list[tuple[int | None, int]], as_of: dt.datetime | None = None,
            mode: str = "recompute", on_step: Hook = no_hook) -> dict[str, int]:
    """Run the orders hop and then the metrics hop for each batch in order.

    Returns the number of ORDERS change rows per batch. The metrics hop of a
    batch without ORDERS changes is skipped without a write."""
    result = {}
    for lo, hi in batches:
        rows = orders_hop(spark, src, state, lo, hi, as_of, on_step)
        on_step("between_hops", str(hi))
        metrics_hop(spark, src, state, hi, as_of, mode, on_step)
        result[str(hi)] = rows
    return result


# The columns of each dimension table that the view uses; the first is the key it is looked up by.
DIMENSION_COLUMNS = {
    "truck": ["truck_id", "primary_city", "region", "country", "franchise_flag", "franchise_id"],
    "franchise": ["franchise_id", "first_name", "last_name"],
    "locations": ["location_id"],
    "menu": ["menu_item_id", "truck_brand_name", "menu_type", "menu_item_name"],
}


def _restated(orders: DataFrame, src: Sources, as_of: dt.datetime | None) -> DataFrame:
    """Changes of ORDERS rows whose truck, franchisee, location or menu item is gone or
    described otherwise now. The rows hold all else that the view needs, so no
    delivered row is read, and none is shuffled."""
    found = ["_has_franchise", "_has_location", "_has_item"]
    rows = orders.select(*VIEW_LINE_COLUMNS, *VIEW_HEADER_COLUMNS, F.struct(*ORDERS_SCHEMA.names).alias("_old"))
    now = describe(rows, src.truck, src.franchise, src.locations, src.menu, ["_old", *found], "left")
    new = F.when(F.expr(" and ".join(found)), F.struct(*VIEW_COLUMNS, stamp(as_of).alias(STAMP)))
    return changes_of_pairs(now.select("_old", new.alias("_new")), ORDERS_SCHEMA.names,
                            [c for c in VIEW_COLUMNS if c != VIEW_KEY])


def lines_of_new_dimension_rows(src: Sources, old_dims: dict[str, DataFrame]) -> DataFrame | None:
    """Ids of lines that may be sold now because their truck, its franchisee, their
    location or menu item was unknown in ``old_dims``; None if no such row is new."""
    def added(key: str, rows: Callable[[Callable[[str], DataFrame]], DataFrame]) -> DataFrame | None:
        new = rows(lambda name: getattr(src, name)).join(
            rows(lambda name: old_dims.get(name, getattr(src, name))), key, "left_anti").distinct()
        return None if new.isEmpty() else new

    headers = src.order_header.select("order_id", "truck_id", "location_id")
    lines = src.order_detail.select("order_detail_id", "order_id", "menu_item_id")
    trucks = added("truck_id", lambda of: of("truck").join(of("franchise"), "franchise_id", "left_semi").select("truck_id"))
    places = added("location_id", lambda of: of("locations").select("location_id"))
    items = added("menu_item_id", lambda of: of("menu").select("menu_item_id"))
    orders = [headers.join(F.broadcast(new), key, "left_semi").select("order_id")
              for key, new in (("truck_id", trucks), ("location_id", places)) if new is not None]
    found = [lines.join(reduce(DataFrame.unionByName, orders), "order_id", "left_semi")] if orders else []
    if items is not None:
        found.append(lines.join(F.broadcast(items), "menu_item_id", "left_semi"))
    return reduce(DataFrame.unionByName, [df.select("order_detail_id") for df in found]).distinct() if found else None


def _dimension_changes(state: RefreshState, src: Sources, old_dims: dict[str, DataFrame], as_of: dt.datetime | None,
                       cached: list[DataFrame], delivered: DataFrame | None = None,
                       corrected: DataFrame | None = None) -> DataFrame:
    """ORDERS changes that new versions of dimension rows cause in all lines but those
    ``delivered`` with them, of which ORDERS has the ``corrected`` ones."""
    orders = state.orders()
    stored_ids = orders.select(F.col(VIEW_KEY).alias("order_detail_id"))
    if corrected is not None:
        orders = orders.join(corrected.withColumnRenamed("order_detail_id", VIEW_KEY), VIEW_KEY, "left_anti")
    changes = _restated(orders, src, as_of)
    ids = lines_of_new_dimension_rows(src, old_dims)
    if ids is None:
        return changes
    if delivered is not None:
        ids = ids.join(delivered, "order_detail_id", "left_anti")
    ids = known_size(ids, cached)
    known = known_size(stored_ids.join(ids, "order_detail_id", "left_semi"), cached)
    ids = known_size(ids.join(known, "order_detail_id", "left_anti"), cached)
    return changes.unionByName(_with_stamp_and_inserts(view_for_lines(src, ids, None, cached), as_of))


@with_cached_plan_coalescing
def dimension_hop(spark: SparkSession, src: Sources, state: RefreshState,
                  old_dims: dict[str, DataFrame], bid: str, as_of: dt.datetime | None = None,
                  on_step: Hook = no_hook) -> int:
    """Carry dimension changes (``src`` holds the new dimension rows, ``old_dims``
    the replaced ones) into ORDERS as batch ``bid``; run the metrics hop for
    the same batch afterwards. Returns the number of ORDERS change rows."""
    log = state.progress
    done = log.find("orders", bid, "done")
    if done:
        return int(done["rows"] or 0)
    if log.find("orders", bid, "changes") is None:
        with released() as cached:
            changes_path = state.folder("changes", "orders", bid)
            _dimension_changes(state, src, old_dims, as_of, cached).write.parquet(changes_path, compression="zstd")
        previous = _previous_waiting(state, bid)
        if previous is not None:
            # Dimension rows do not decide whether a line has its header.
            log.record("orders", bid, "waiting", previous["path"])
        _record_changes(state, bid, changes_path)
        on_step("orders_changes_saved", bid)
    return publish_orders(spark, state, bid, on_step)
