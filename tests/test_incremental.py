"""The two-hop refresh on made-up deliveries: batches, splits, replay,
restarts and the literal (delta) mode."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from galley.plans import incremental as inc
from galley.plans import metrics as mt
from tests.frames import D, frame, golden_tables, line
from tests.helpers import diff_rows, spark_rows

POS = ["order_detail", "order_header", "truck", "franchise", "locations", "menu"]
WEATHER = ["history_day", "postal_codes", "country"]


def deliveries(spark):
    """Golden tables delivered in 2021, then: 2022 adds line 7 to order 1;
    2023 corrects line 1's price to 12.00; 2024 corrects line 4 to an
    unknown menu item (so it leaves the view and its day empties), and
    delivers a header for a line that arrived without one in 2022."""
    t = golden_tables(spark)
    extra = frame(spark, "order_detail", [
        line(7, 1, 7, "4.00", year=2022), line(8, 9, 7, "3.00", year=2022),
        line(1, 1, 7, "12.00", year=2023), line(4, 4, 999, "8.00", year=2024)])
    late_header = frame(spark, "order_header", [
        {"order_id": 9, "truck_id": 20, "location_id": 100,
         "order_ts": __import__("datetime").datetime(2021, 3, 1, 15, 0), "year": 2024,
         "order_amount": D(0), "order_total": D(0), "order_channel": "Kiosk"}])
    t["order_detail"] = t["order_detail"].unionByName(extra)
    t["order_header"] = t["order_header"].unionByName(late_header)
    return inc.Sources(*[t[n] for n in POS + WEATHER])


def batch_metrics(src, up_to):
    cut = replace(src, order_detail=src.order_detail.where(F.col("year") <= up_to),
                  order_header=src.order_header.where(F.col("year") <= up_to))
    return mt.daily_city_metrics(*[getattr(cut, n) for n in POS + WEATHER])


def stored(state):
    return spark_rows(state.metrics().drop("META_UPDATED_AT"))


def test_each_batch_equals_batch_metrics(spark, scratch):
    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)
    for lo, hi in inc.yearly_batches([2021, 2022, 2023, 2024]):
        inc.refresh(spark, src, state, [(lo, hi)])
        assert diff_rows(stored(state), spark_rows(batch_metrics(src, hi))) == "", hi
    rows = {(r.DATE.isoformat(), r.CITY_NAME): r.DAILY_SALES for r in state.metrics().collect()}
    assert rows[("2021-03-01", "Boston")] == D("21.5000")
    assert ("2021-03-02", "Boston") not in rows
    assert rows[("2021-03-01", "Paris")] == D("3.0000")


def test_any_split_gives_the_same_metrics(spark, scratch):
    src = deliveries(spark)
    one = inc.RefreshState(spark, f"{scratch}/one")
    inc.refresh(spark, src, one, [(None, 2024)])
    two = inc.RefreshState(spark, f"{scratch}/two")
    inc.refresh(spark, src, two, [(None, 2022), (2022, 2024)])
    assert diff_rows(stored(one), stored(two)) == ""
    assert diff_rows(stored(one), spark_rows(batch_metrics(src, 2024))) == ""


def test_replay_and_empty_run_write_nothing(spark, scratch):
    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)
    batches = inc.yearly_batches([2021, 2022, 2023, 2024])
    inc.refresh(spark, src, state, batches)
    before = (spark_rows(state.orders()), spark_rows(state.metrics()))
    records = len(state.progress.records())
    inc.refresh(spark, src, state, batches)
    assert len(state.progress.records()) == records
    reread = inc.RefreshState(spark, scratch)
    assert (spark_rows(reread.orders()), spark_rows(reread.metrics())) == before


@pytest.mark.parametrize("stop", [None, "orders_changes_saved", "between_hops"])
def test_rows_that_come_late_to_an_applied_year_are_applied_once(spark, scratch, stop):
    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)
    batches = inc.yearly_batches([2021, 2022, 2023, 2024])
    inc.refresh(spark, src, state, batches)

    def hook(step, batch):
        if step == stop and batch.startswith("2022"):
            raise inc.StopRequested(step)

    # Line 10 is new; line 1 had a later correction, which stays.
    late = replace(src, order_detail=src.order_detail.unionByName(frame(spark, "order_detail", [
        line(10, 1, 7, "2.00", year=2022), line(1, 1, 7, "50.00", year=2022)])))
    if stop:
        with pytest.raises(inc.StopRequested):
            inc.refresh(spark, late, state, batches, on_step=hook)
        # More rows come before the restart.
        late = replace(late, order_detail=late.order_detail.unionByName(
            frame(spark, "order_detail", [line(11, 1, 7, "1.00", year=2022)])))
    restarted = inc.RefreshState(spark, scratch)
    changed = inc.refresh(spark, late, restarted, batches)
    assert changed == {"2021": 0, "2022": 2 if stop == "orders_changes_saved" else 1, "2023": 0, "2024": 0}
    rows = {(r.DATE.isoformat(), r.CITY_NAME): r.DAILY_SALES for r in restarted.metrics().collect()}
    assert rows[("2021-03-01", "Boston")] == D("24.5000" if stop else "23.5000")
    assert diff_rows(stored(restarted), spark_rows(batch_metrics(late, 2024))) == ""
    records = len(restarted.progress.records())
    assert set(inc.refresh(spark, late, restarted, batches).values()) == {0}
    assert len(restarted.progress.records()) == records


@pytest.mark.parametrize("stop", ["orders_changes_saved", "orders_published", "between_hops",
                                  "metrics_staged"])
def test_restart_after_a_stop_loses_and_repeats_nothing(spark, scratch, stop):
    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)
    batches = [(None, 2022), (2022, 2024)]
    hits = []

    def hook(step, batch):
        if step == stop and batch == "2024" and not hits:
            hits.append(step)
            raise inc.StopRequested(step)

    with pytest.raises(inc.StopRequested):
        inc.refresh(spark, src, state, batches, on_step=hook)
    restarted = inc.RefreshState(spark, scratch)
    inc.refresh(spark, src, restarted, batches, on_step=hook)
    assert diff_rows(stored(restarted), spark_rows(batch_metrics(src, 2024))) == ""
    orders = spark_rows(restarted.orders().drop("META_UPDATED_AT"))
    assert len(orders) == len({r[4] for r in orders})


def test_delta_mode_overwrites_sales_with_batch_changes(spark, scratch):
    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)
    inc.refresh(spark, src, state, inc.yearly_batches([2021, 2022]), mode="delta")
    rows = {(r.DATE.isoformat(), r.CITY_NAME): r.DAILY_SALES for r in state.metrics().collect()}
    assert rows[("2021-03-01", "Boston")] == D("4.0000")
    inc.refresh(spark, src, state, [(2022, 2023)], mode="delta")
    rows = {(r.DATE.isoformat(), r.CITY_NAME): r.DAILY_SALES for r in state.metrics().collect()}
    assert rows[("2021-03-01", "Boston")] == D("22.0000")


def test_view_changes_first_read_is_all_inserts(spark):
    src = deliveries(spark)
    rows = inc.view_changes(src, None, 2021).collect()
    assert {r._change_action for r in rows} == {"INSERT"}
    assert sorted(r.ORDER_DETAIL_ID for r in rows) == [1, 2, 3, 4]


def test_a_view_reader_gets_each_change_once(spark, scratch):
    src = deliveries(spark)
    first = inc.ViewReader(spark, scratch).read(src, 2021)
    assert sorted(r.ORDER_DETAIL_ID for r in first.collect()) == [1, 2, 3, 4]
    later = inc.ViewReader(spark, scratch)
    assert diff_rows(spark_rows(later.read(src, 2024)), spark_rows(inc.view_changes(src, 2021, 2024))) == ""
    assert later.position() == 2024
    assert inc.ViewReader(spark, scratch).read(src, 2024).count() == 0


def test_yearly_refresh_on_odd_tables_keeps_orders_and_waiting_lines_exact(spark, data_root, scratch):
    from galley import jobs
    from galley.plans.flattened import current_order_headers, current_order_lines, pos_flattened

    root = f"{data_root}/odd"
    src = jobs.sources(spark, root)
    state = inc.RefreshState(spark, scratch)
    inc.refresh(spark, src, state, inc.yearly_batches(inc.delivery_years(src)))
    view = pos_flattened(*[getattr(src, n) for n in POS])
    assert diff_rows(spark_rows(state.orders().drop("META_UPDATED_AT")), spark_rows(view)) == ""
    last = [r for r in state.progress.records() if r["step"] == "waiting"][-1]
    waiting = spark.read.parquet(last["path"])
    want = current_order_lines(src.order_detail).join(
        current_order_headers(src.order_header, []), "order_id", "left_anti")
    assert diff_rows(spark_rows(waiting.select(*want.columns)), spark_rows(want)) == ""


def test_dimension_changes_flow_into_orders_and_metrics(spark, scratch):
    """Move truck 20 from Paris to Lyon, then add the unknown menu item 9 (so
    line 6 starts to sell); replaying the last change changes nothing."""
    src = deliveries(spark)
    one_year = replace(src, order_detail=src.order_detail.where(F.col("year") <= 2021),
                       order_header=src.order_header.where(F.col("year") <= 2021))
    state = inc.RefreshState(spark, scratch)
    inc.refresh(spark, one_year, state, [(None, 2021)])
    moved = one_year.truck.withColumn(
        "primary_city", F.when(F.col("truck_id") == 20, "Lyon").otherwise(F.col("primary_city")))
    step5 = replace(one_year, truck=moved)
    inc.dimension_hop(spark, step5, state, {"truck": one_year.truck}, "move-truck-20")
    inc.metrics_hop(spark, step5, state, "move-truck-20")
    rows = {(r.DATE.isoformat(), r.CITY_NAME): r for r in state.metrics().collect()}
    assert ("2021-03-01", "Paris") not in rows
    assert rows[("2021-03-01", "Lyon")].DAILY_SALES == D("0.0000")
    assert rows[("2021-03-01", "Lyon")].AVG_TEMPERATURE_FAHRENHEIT is None
    menu9 = step5.menu.unionByName(frame(spark, "menu", [
        {"menu_item_id": 9, "menu_id": 2, "menu_type_id": 1, "menu_type": "Tacos",
         "truck_brand_name": "Taco Town", "menu_item_name": "Burrito",
         "cost_of_goods_usd": D(2), "sale_price_usd": D(7)}]))
    step6 = replace(step5, menu=menu9)
    inc.dimension_hop(spark, step6, state, {"menu": step5.menu}, "add-item-9")
    inc.metrics_hop(spark, step6, state, "add-item-9")
    rows = {(r.DATE.isoformat(), r.CITY_NAME): r.DAILY_SALES for r in state.metrics().collect()}
    assert rows[("2021-03-01", "Boston")] == D("92.5000")
    assert diff_rows(stored(state), spark_rows(batch_metrics(step6, 2021))) == ""
    before = spark_rows(state.orders())
    assert inc.dimension_hop(spark, step6, state, {"menu": step5.menu}, "add-item-9-again") == 0
    assert diff_rows(spark_rows(state.orders()), before) == ""
    # A later yearly delivery still takes the fast path on the new dimensions.
    later = replace(src, truck=moved, menu=menu9)
    inc.refresh(spark, later, state, [(2021, 2022)])
    assert diff_rows(stored(state), spark_rows(batch_metrics(later, 2022))) == ""
