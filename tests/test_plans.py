"""Physical plan checks: pruned scans, broadcast dimensions, map-side limits,
partition pruning, and no Python or cartesian operators."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from galley import jobs
from galley.operators.maintain import no_hook
from galley.plans import incremental as inc
from galley.schemas import METRICS_SCHEMA
from galley.session import scoped_conf
from galley.sources.store import MonthlyTable, ProgressLog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_broadcasts_dimensions(spark, data_root):
    plan = plan_text(jobs.daily_city_metrics(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert plan.count("BroadcastHashJoin") >= 4


def test_current_lines_limit_before_the_shuffle(spark, data_root):
    plan = plan_text(jobs._current_lines(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(jobs.daily_city_sales(spark, f"{data_root}/sf0.001"))
    scan = [ln for ln in plan.splitlines() if "order_detail.parquet" in ln][0]
    assert "line_number" not in scan and "discount_id" not in scan


def test_touched_partitions_are_pruned_at_the_scan(spark, scratch):
    import datetime as dt
    rows = [(dt.date(2021, m, 1), "A", "B", None, None, None, None, None, None, None)
            for m in (1, 2, 3)]
    df = spark.createDataFrame(rows, METRICS_SCHEMA)
    table = MonthlyTable(ProgressLog(spark, f"{scratch}/log"), "t", f"{scratch}/table", METRICS_SCHEMA, "DATE")
    table.replace("1", [202101, 202102, 202103], lambda: df, no_hook)
    pruned = table.rows([202102])
    assert pruned.count() == 1
    assert {file.split("_month=")[1][:6] for file in pruned.inputFiles()} == {"202102"}


def test_refresh_reads_only_the_months_of_changed_lines(spark, scratch):
    from tests.test_incremental import deliveries

    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)
    march = src.order_header
    may = march.withColumns({"order_id": F.col("order_id") + 100, "order_ts": F.expr("order_ts + interval 2 months")})
    lines = src.order_detail.withColumns({"order_id": F.col("order_id") + 100, "order_detail_id": F.col("order_detail_id") + 100})
    src = replace(src, order_header=march.unionByName(may), order_detail=src.order_detail.unionByName(lines))
    inc.orders_hop(spark, src, state, None, 2021)
    stored = state.orders_of(spark.createDataFrame([(101,)], "order_detail_id long"))
    assert [r.ORDER_DETAIL_ID for r in stored.collect()] == [101]
    assert {file.split("_month=")[1][:6] for file in stored.inputFiles()} == {"202105"}


def test_item_pairs_never_join_an_order_with_itself(spark, data_root):
    plan = plan_text(jobs.item_pair_affinity(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_changes_read_order_lines_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    view = inc.view_changes(jobs.sources(spark, root), 2021, 2024)
    for changes in (jobs.table_changes(spark, root), view):
        assert plan_text(changes).count("order_detail.parquet") == 1


def test_statement_lines_are_not_dealt_by_item(spark, data_root):
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_text(jobs.franchise_statement(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin [menu_item_id" in plan


def test_ingredients_multiply_baskets_not_orders(spark):
    from galley.plans.ingredients import ingredient_demand

    view = spark.range(40).selectExpr("date('2021-03-01') ORDER_TS_DATE", "'Peru' COUNTRY", "id div 2 ORDER_ID",
                                      "id % 2 MENU_ITEM_ID", "3 QUANTITY")
    names = ",".join(f'"i{n}"' for n in range(50))
    health = f'{{"menu_item_health_metrics": [{{"ingredients": [{names}]}}]}}'
    menu = spark.createDataFrame([(0, health), (1, health)], "menu_item_id long, menu_item_health_metrics_obj string")
    demand = ingredient_demand(view, menu)
    assert {(r.units, r.orders, r.menu_items) for r in demand.collect()} == {(120, 20, 2)}
    assert not re.search(r"keys=\[[^]]*ingredient[^]]*ORDER_ID", plan_text(demand))
