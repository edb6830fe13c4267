"""Version histories, restated sales, ingredients and discarded change sets, against plain versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from galley import jobs
from galley.plans import change_sets as cs
from galley.plans import incremental as inc
from galley.plans.flattened import pos_flattened
from galley.plans.ingredients import INGREDIENT_DEMAND_SQL, item_ingredients
from galley.plans.restatements import sales_restatements
from galley.schemas import ORDERS_SCHEMA
from galley.sources.store import path_exists
from tests.helpers import diff_rows, duck, duck_rows, spark_rows
from tests.test_incremental import POS, batch_metrics, deliveries, stored


def plain_restatements(tables, years):
    """From the whole view after each delivery year."""
    before = {}
    for year in years:
        view = pos_flattened(*tables, up_to_year=year).select("ORDER_DETAIL_ID", "ORDER_TS_DATE", "PRIMARY_CITY", "COUNTRY", "PRICE")
        after = {(r[0], *r[1:4]): r.PRICE or 0 for r in view.collect()}
        groups = {}
        for now, rows in ((0, before), (1, after)):
            for key, price in rows.items():
                sums = groups.setdefault(key[1:], [0, 0, 0, 0, 0])
                sums[now] += price
                if key in before and key in after:
                    sums[4] += price if now else -price
                else:
                    sums[2 if now else 3] += price
        known = {key[1:] for key in before}
        yield from ((year, *group, *sums) for group, sums in groups.items() if group in known and sums[0] != sums[1])
        before = after


@pytest.mark.parametrize("tables", ["odd", None])
def test_restated_sales(spark, data_root, tables):
    src = jobs.sources(spark, f"{data_root}/{tables}") if tables else deliveries(spark)
    tables = [getattr(src, name) for name in POS]
    want = list(plain_restatements(tables, inc.delivery_years(src)))
    assert want and diff_rows(spark_rows(sales_restatements(*tables)), want) == ""


def test_ingredients(spark, data_root):
    root = f"{data_root}/odd"
    assert diff_rows(spark_rows(jobs.ingredient_demand(spark, root)), duck_rows(duck(root), INGREDIENT_DEMAND_SQL)) == ""
    lists = ['{"menu_item_health_metrics": [{"ingredients": ["a", "b", null, "a"]}, {"ingredients": null}, {"ingredients": ["b\\u00e9"]}]}',
             '{"menu_item_health_metrics": []}', "{broken", None]
    menu = spark.createDataFrame(list(enumerate(lists)), "menu_item_id long, menu_item_health_metrics_obj string")
    assert sorted(map(tuple, item_ingredients(menu).collect()), key=str) == sorted(
        [(0, "a"), (0, "b"), (0, "bé"), (1, None), (2, None), (3, None)], key=str)


def test_change_sets_go_once_every_reader_has_used_them(spark, scratch):
    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)
    inc.refresh(spark, src, state, inc.yearly_batches([2021, 2022, 2023]))
    report = cs.ChangeReader(state, "report")
    report.read_until(2022)
    before = spark_rows(state.orders()), spark_rows(state.metrics())
    kept = [(2021, 4, 0, 0), (2022, 1, 0, 0), (2023, 2, 1, 2)]
    for _ in range(2):
        assert spark_rows(cs.clean_up(state, ["report"])) == kept
    assert (spark_rows(state.orders()), spark_rows(state.metrics())) == before
    assert [r.ORDER_DETAIL_ID for r in report.changes().collect()] == [1, 1]
    report.read_until()
    assert report.changes().select(*ORDERS_SCHEMA.names).count() == 0
    # Lines that wait for a header are still known, and a later delivery gives the same as ever.
    inc.refresh(spark, src, state, [(2023, 2024)])
    assert diff_rows(stored(state), spark_rows(batch_metrics(src, 2024))) == ""
    # Another run leaves folders alone that it has not written.
    other = inc.RefreshState(spark, scratch)
    cs.ChangeReader(other, "report").read_until()
    cs.clean_up(other, ["report"])
    assert path_exists(spark, cs.change_sets(other)[-1]["path"])
    assert other.orders().where(F.col("ORDER_DETAIL_ID") == 8).count() == 1
