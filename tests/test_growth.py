"""Work that must not grow faster than the tables."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from galley import jobs
from galley.plans import incremental as inc
from galley.plans.flattened import flatten, pos_flattened
from galley.schemas import ORDERS_SCHEMA
from galley.sources import loading
from galley.sources.store import MonthlyTable, ProgressLog
from tests.helpers import diff_rows, spark_rows
from tests.test_incremental import deliveries


def test_loads_write_yearly_folders_without_a_sort(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(loading, "start_table_load", lambda *args: None)
    monkeypatch.setattr(loading, "_await_all", lambda queries: seen.append(
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
    monkeypatch.setattr(loading.RawLayer, "read", lambda self, spark, name: spark.range(0).select(F.lit(2019).alias("year")))
    loading.year_partition_load(spark, loading.RawLayer("unused"), dict.fromkeys(loading.YEARLY_TABLES, ""))
    assert [int(n) > 0 for n in seen] == [True]


def test_lines_meet_their_headers_before_they_get_names(spark):
    s = deliveries(spark)
    view = flatten(s.order_detail, s.order_header, s.truck, s.franchise, s.locations, s.menu)
    joins = [row for row in view._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in row]
    assert len(joins) == 5 and "order_id" in joins[-1].lower()


def test_renamed_and_removed_dimension_rows_change_stored_orders_without_a_shuffle(spark):
    s = deliveries(spark)
    view = pos_flattened(s.order_detail, s.order_header, s.truck, s.franchise, s.locations, s.menu)
    orders = spark.createDataFrame(view.withColumn(inc.STAMP, F.lit(dt.datetime(2024, 1, 1))).select(*ORDERS_SCHEMA.names).collect(),
                                   ORDERS_SCHEMA)
    item = orders.first().MENU_ITEM_ID
    sold = orders.where(F.col("MENU_ITEM_ID") == item).count()
    small = {name: F.broadcast(getattr(s, name)) for name in ("truck", "franchise", "locations")}
    renamed = replace(s, **small, menu=s.menu.withColumn("menu_item_name", F.when(F.col("menu_item_id") == item, "New").otherwise(
        F.col("menu_item_name"))))
    changes = inc._restated(orders, replace(renamed, menu=F.broadcast(renamed.menu)), None)
    assert "hashpartitioning" not in changes._jdf.queryExecution().executedPlan().toString()
    assert [(r[0], r[1], r[2]) for r in changes.groupBy("_change_action", "_change_is_update").count().sort("_change_action").collect()] == [
        ("DELETE", True, sold), ("INSERT", True, sold)]
    assert inc.lines_of_new_dimension_rows(renamed, {"menu": s.menu}) is None
    removed = inc._restated(orders, replace(s, menu=s.menu.where(F.col("menu_item_id") != item)), None)
    assert [(r._change_action, r._change_is_update) for r in removed.collect()] == [("DELETE", False)] * sold


def test_changes_of_all_deliveries_come_from_one_pass(spark, scratch):
    s = deliveries(spark)
    changes = inc.view_changes(s, None, 2024, by_delivery=True)
    for before, year in ((None, 2021), (2021, 2022), (2022, 2023), (2023, 2024)):
        own = changes.where(F.col("_delivery") == year).drop("_delivery")
        assert diff_rows(spark_rows(own), spark_rows(inc.view_changes(s, before, year))) == "", year
    for name, table in vars(s).items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    summary = jobs.delivery_change_summary(spark, scratch)
    assert sorted(spark_rows(summary)) == [(2021, 4, 0, 0, 3), (2022, 1, 0, 0, 1), (2023, 0, 1, 0, 1), (2024, 1, 0, 1, 2)]
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert len([row for row in plan.splitlines() if "Relation" in row and "order_detail_id" in row and "price" in row]) == 1


def test_fingerprints_tell_which_month_has_other_rows(spark, scratch):
    table = MonthlyTable(ProgressLog(spark, f"{scratch}/log"), "t", f"{scratch}/t",
                         spark.range(0).selectExpr("date(null) day", "id").schema, "day")
    rows = lambda last: spark.createDataFrame([(dt.date(2024, 1, 5), 1), (dt.date(2024, 2, 5), last), (None, 3)], table.schema)
    assert table.fingerprints() == {}
    table.replace("a", [202401, 202402, None], lambda: rows(2), lambda *step: None)
    before = table.fingerprints()
    table.replace("b", [202401, 202402, None], lambda: rows(2), lambda *step: None)
    assert table.fingerprints() == before
    table.replace("c", [202401, 202402, None], lambda: rows(9), lambda *step: None)
    assert {month for month, value in table.fingerprints().items() if value != before[month]} == {"202402"}


def test_a_delivery_is_not_sorted_to_find_the_few_waiting_lines(spark, scratch, monkeypatch):
    s, state, seen = deliveries(spark), inc.RefreshState(spark, scratch), []
    inc.orders_hop(spark, s, state, None, 2021)

    def note(lines, headers, own=inc._with_headers):
        seen.append((spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
                     lines._jdf.queryExecution().analyzed().toString()))
        return own(lines, headers)

    monkeypatch.setattr(inc, "_with_headers", note)
    monkeypatch.setattr(inc, "current_order_lines", lambda lines: lines)
    inc.orders_hop(spark, s, state, 2021, 2022)
    [(size, plan)] = seen
    assert size == "16m"
    # Waiting lines only meet keys that are sent to the tasks.
    assert 0 < plan.count("Join Left") == plan.count("ResolvedHint (strategy=broadcast)")
