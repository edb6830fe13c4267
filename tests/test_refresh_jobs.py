"""Named tables, the full run, dated dimension changes, late weather, and what a refresh logs about itself."""

import datetime as dt
from dataclasses import replace

import pytest
from galley.plans import elt
from galley.plans import incremental as inc
from galley.plans.flattened import pos_flattened
from galley.plans.late_weather import refresh_by_month, weather_hop
from galley.plans.metrics import METRIC_KEYS, daily_city_metrics
from galley.plans.weather import daily_city_weather
from galley.sources import loading
from tests.frames import D, frame, golden_tables, line, weather
from tests.helpers import diff_rows, spark_rows
from tests.test_incremental import POS, WEATHER, deliveries, stored

FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 2)


def deliver(tables, folder, mode="append"):
    for name, rows in tables.items():
        writer = rows.coalesce(1).write.mode(mode)
        (writer.partitionBy("year") if name in loading.YEARLY_TABLES else writer).parquet(f"{folder}/{name}")


def by_name(spark):
    return {name: spark_rows(spark.table(name)) for name in elt.CONTROL_COLUMNS}


def test_a_reader_gets_rows_that_come_late_to_years_it_has_read(spark, scratch):
    src = deliveries(spark)
    assert inc.ViewReader(spark, scratch, start=2021).read(src, 2023).count() == 3
    # Line 10 is new, line 2 is corrected, line 1 has a later correction already.
    late = replace(src, order_detail=src.order_detail.unionByName(frame(spark, "order_detail", [
        line(10, 1, 7, "2.00", year=2022), line(2, 2, 7, "6.00", year=2022), line(1, 1, 7, "50.00", year=2022)])))
    got = inc.ViewReader(spark, scratch).read(late, 2022).collect()
    assert sorted((r.ORDER_DETAIL_ID, r._change_action, r._change_is_update, r.PRICE) for r in got) == [
        (2, "DELETE", True, D("5.5000")), (2, "INSERT", True, D("6.0000")), (10, "INSERT", False, D("2.0000"))]
    reader = inc.ViewReader(spark, scratch)
    assert reader.position() == 2023 and reader.read(late, 2023).count() == 0
    assert diff_rows(spark_rows(reader.read(late, 2024)), spark_rows(inc.view_changes(late, 2023, 2024))) == ""


def test_status_is_what_the_hops_have_logged(spark, scratch):
    src = deliveries(spark)
    state = inc.RefreshState(spark, scratch)

    def stop(step, batch):
        if (step, batch) == ("between_hops", "2024"):
            raise inc.StopRequested(step)

    with pytest.raises(inc.StopRequested):
        inc.refresh(spark, src, state, inc.yearly_batches([2021, 2022, 2023, 2024]), on_step=stop)
    first, second = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    boston, paris = ("Boston", "United States"), ("Paris", "France")
    columns = ["delivery_year", "hop", "date", "city_name", "country_desc", "finished", "change_rows", "action"]
    status = lambda: spark_rows(inc.refresh_status(inc.RefreshState(spark, scratch)).select(*columns))
    done = [
        (2021, "orders", None, None, None, True, 4, None), (2021, "daily_city_metrics", first, *boston, True, 2, "written"),
        (2021, "daily_city_metrics", first, *paris, True, 1, "written"),
        (2021, "daily_city_metrics", second, *boston, True, 1, "written"),
        (2022, "orders", None, None, None, True, 1, None), (2022, "daily_city_metrics", first, *boston, True, 1, "written"),
        (2023, "orders", None, None, None, True, 2, None), (2023, "daily_city_metrics", first, *boston, True, 2, "written"),
        (2024, "orders", None, None, None, True, 2, None)]
    assert diff_rows(status(), [*done, (2024, "daily_city_metrics", None, None, None, False, 0, None)]) == ""
    inc.refresh(spark, src, state, inc.yearly_batches([2021, 2022, 2023, 2024]))
    assert diff_rows(status(), [*done, (2024, "daily_city_metrics", first, *paris, True, 1, "written"),
                                (2024, "daily_city_metrics", second, *boston, True, 1, "removed")]) == ""


def test_late_weather_stamps_only_rows_that_it_changes(spark, scratch):
    t = golden_tables(spark)
    src = inc.Sources(*[t[n] for n in POS + WEATHER])
    state = inc.RefreshState(spark, scratch)
    refresh_by_month(spark, src, state, FIRST)
    assert diff_rows(stored(state), spark_rows(daily_city_metrics(*[t[n] for n in POS + WEATHER]))) == ""
    april = dt.datetime(2021, 4, 1)
    stamps = lambda: {tuple(r)[:2]: r.META_UPDATED_AT for r in state.metrics().select(*METRIC_KEYS, inc.STAMP).collect()}
    want = {(dt.date(2021, 3, 1), "Boston"): april, (dt.date(2021, 3, 1), "Paris"): FIRST, (dt.date(2021, 3, 2), "Boston"): april}
    assert stamps() == want
    # One more observation changes one day.
    more = src.history_day.unionByName(frame(spark, "history_day", [weather("2021-03-02", "02102", "US", "40.0", None, "1.0")]))
    new = daily_city_weather(more, src.postal_codes, src.country)
    assert [weather_hop(spark, new, state, [202103], "more", SECOND) for _ in range(2)] == [1, 1]
    assert weather_hop(spark, new, state, [202103], "again", SECOND) == 0
    assert stamps() == want | {(dt.date(2021, 3, 2), "Boston"): SECOND}
