"""Job entry points: each takes a session and the folder of delivered tables.

Every job reads the raw tables it needs from ``root`` and returns a lazy
DataFrame (batch jobs) or runs its stateful work below the shared folder
named by ``spark.checkpoint.dir`` and returns the resulting table.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce as _reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.functions.registry import call_by_name, register_sql_functions
from galley.operators.versions import version_history
from galley.plans import approximate as ap
from galley.plans import baskets as bk
from galley.plans import catalog as cat
from galley.plans import change_sets as cs
from galley.plans import conversions as cv
from galley.plans import data_quality as dq
from galley.plans import delivery_reports as dlr
from galley.plans import dimension_refresh as dr
from galley.plans import flattened as fl
from galley.plans import forecast as fc
from galley.plans import franchise_statement as fs
from galley.plans import incremental as inc
from galley.plans import ingredients as ing
from galley.plans import late_weather as lw
from galley.plans import metrics as mt
from galley.plans import order_lines as ol
from galley.plans import order_reports as orp
from galley.plans import persons as ps
from galley.plans import restatements as rst
from galley.plans import retention as rt
from galley.plans import sales_reports as sr
from galley.plans import users as us
from galley.plans import weather as wx
from galley.plans import weather_sales as ws
from galley.session import new_run_dir
from galley.sources import raw_schemas as rs
from galley.sources.tables import read_table

POS_INPUTS = ["order_detail", "order_header", "truck", "franchise", "locations", "menu"]
WEATHER_INPUTS = ["history_day", "postal_codes", "country"]


def _read(spark: SparkSession, root: str, names: list[str]) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's table to a new folder below the shared one and read it back."""
    path = f"{new_run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _current_lines(spark: SparkSession, root: str) -> DataFrame:
    return fl.current_order_lines(read_table(spark, root, "order_detail"))


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of current order lines; returns its rows."""
    return _stored(spark, _current_lines(spark, root), "current_order_lines")


def current_order_headers(spark: SparkSession, root: str) -> DataFrame:
    return fl.current_order_headers(read_table(spark, root, "order_header"))


def pos_flattened(spark: SparkSession, root: str) -> DataFrame:
    return fl.pos_flattened(*_read(spark, root, POS_INPUTS))


def published_pos_flattened(spark: SparkSession, root: str) -> DataFrame:
    """Publish the flattened view in the harmonized layer; returns its rows."""
    cat.publish_flattened_view(spark, cat.delivered_names(root, fl.POS_TABLE_NAMES))
    return pos_flattened(spark, root)


def orders_as_of_delivery(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    return fl.pos_flattened(*_read(spark, root, POS_INPUTS), up_to_year=year)


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines that the flattened view leaves out to a table of their own."""
    return _stored(spark, fl.order_line_quarantine(*_read(spark, root, POS_INPUTS)), "order_line_quarantine")


def weather_harmonized(spark: SparkSession, root: str) -> DataFrame:
    return wx.weather_harmonized(*_read(spark, root, WEATHER_INPUTS))


def daily_city_weather(spark: SparkSession, root: str) -> DataFrame:
    return wx.daily_city_weather(*_read(spark, root, WEATHER_INPUTS))


def daily_city_sales(spark: SparkSession, root: str) -> DataFrame:
    return mt.daily_city_sales(*_read(spark, root, POS_INPUTS))


def daily_city_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.daily_city_metrics(*_read(spark, root, POS_INPUTS + WEATHER_INPUTS))


def daily_city_metrics_literal(spark: SparkSession, root: str) -> DataFrame:
    return mt.metrics_literal(daily_city_metrics(spark, root))


def metrics_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return mt.metrics_preview(daily_city_metrics(spark, root), n)


# --- sales reports over the flattened view -------------------------------------------


def _view(spark: SparkSession, root: str) -> DataFrame:
    return pos_flattened(spark, root)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sr.basket_size_distribution(_view(spark, root))


def franchisee_truck_roster(spark: SparkSession, root: str) -> DataFrame:
    return sr.franchisee_truck_roster(_view(spark, root), read_table(spark, root, "truck"),
                                      read_table(spark, root, "franchise"))


def sales_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return sr.sales_per_capita(_view(spark, root), read_table(spark, root, "country"))


def truck_active_days(spark: SparkSession, root: str) -> DataFrame:
    return sr.truck_active_days(_view(spark, root))


def monthly_brand_sales(spark: SparkSession, root: str) -> DataFrame:
    return sr.monthly_brand_sales(_view(spark, root))


def franchise_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sr.franchise_revenue(_view(spark, root))


def franchise_statement(spark: SparkSession, root: str) -> DataFrame:
    return fs.franchise_statement(*_read(spark, root, ["order_detail", "order_header", "truck", "truck_changes",
                                                       "menu", "menu_changes"]))


def menu_item_margin(spark: SparkSession, root: str) -> DataFrame:
    return sr.menu_item_margin(_view(spark, root), read_table(spark, root, "menu"))


def top_items_per_city(spark: SparkSession, root: str) -> DataFrame:
    return sr.top_items_per_city(_view(spark, root))


def truck_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return sr.truck_daily_sales(_view(spark, root))


def city_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    return sr.city_sales_rollup(_view(spark, root))


def rolling_7day_city_sales(spark: SparkSession, root: str) -> DataFrame:
    return sr.rolling_7day_city_sales(daily_city_sales(spark, root))


def city_rank_per_day(spark: SparkSession, root: str) -> DataFrame:
    return sr.city_rank_per_day(daily_city_sales(spark, root))


def year_over_year_city_sales(spark: SparkSession, root: str) -> DataFrame:
    return sr.year_over_year_city_sales(_view(spark, root))


# --- order header reports and audits -------------------------------------------------

def location_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    return orp.location_monthly_orders(read_table(spark, root, "order_header"),
                                       read_table(spark, root, "locations"))


def discount_usage(spark: SparkSession, root: str) -> DataFrame:
    return orp.discount_usage(read_table(spark, root, "order_header"))


def customer_order_frequency(spark: SparkSession, root: str) -> DataFrame:
    return orp.customer_order_frequency(read_table(spark, root, "order_header"))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return rt.customer_retention_cohorts(read_table(spark, root, "order_header"))


def sales_by_channel_hour(spark: SparkSession, root: str) -> DataFrame:
    return orp.sales_by_channel_hour(read_table(spark, root, "order_header"))


def currency_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return orp.currency_mismatch_report(*_read(spark, root, ["order_header", "truck", "country"]))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return orp.late_arrivals_report(*_read(spark, root, ["order_header", "order_detail"]))


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return orp.order_total_reconciliation(read_table(spark, root, "order_header"),
                                          _current_lines(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return dq.duplicate_rows_report({t: read_table(spark, root, t) for t in dq.AUDITED_TABLES})


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return dq.weather_coverage_gaps(*_read(spark, root, ["postal_codes", "history_day"]))


# --- users -----------------------------------------------------------------------------

USER_INPUTS = ["user_detail", "user_detail_2"]


def union_user_detail(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return us.union_user_detail(*_read(spark, root, USER_INPUTS), as_of=as_of)


def published_union_user_detail(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Publish the view of all users in the harmonized layer; returns its rows."""
    as_of = as_of or _dt.datetime.now()
    cat.publish_user_view(spark, *cat.delivered_names(root, USER_INPUTS).values(), as_of)
    return union_user_detail(spark, root, as_of)


def salary_rounded_rate(spark: SparkSession, root: str) -> DataFrame:
    return us.salary_rounded(read_table(spark, root, "user_detail"))


def user_email_domains(spark: SparkSession, root: str) -> DataFrame:
    return us.user_email_domains(*_read(spark, root, USER_INPUTS))


def user_salary_by_country(spark: SparkSession, root: str) -> DataFrame:
    return us.user_salary_by_country(*_read(spark, root, USER_INPUTS))


def user_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return us.user_quality_report(*_read(spark, root, USER_INPUTS))


def user_golden_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of each user id's person; returns one complete record per person."""
    users = _read(spark, root, USER_INPUTS)
    return ps.golden_records(*users, _stored(spark, ps.person_ids(*users), "user_persons"))


# --- change capture, upserts and the incremental refresh -------------------------------


def sources(spark: SparkSession, root: str) -> inc.Sources:
    return inc.Sources(*_read(spark, root, POS_INPUTS + WEATHER_INPUTS))


def table_changes(spark: SparkSession, root: str, old_year: int = 2021,
                  new_year: int = 2024) -> DataFrame:
    return ol.current_line_changes(read_table(spark, root, "order_detail"), old_year, new_year)


def pos_flattened_changes(spark: SparkSession, root: str, old_year: int | None = 2021,
                          new_year: int = 2024, state_dir: str | None = None) -> DataFrame:
    """Changes of the flattened view since its last read, up to ``new_year``.

    The position is kept in ``state_dir``. A reader that has none there yet begins
    after ``old_year``, or with every row if that is None.
    """
    reader = inc.ViewReader(spark, state_dir or new_run_dir(spark, "view-changes"), old_year)
    return reader.read(sources(spark, root), new_year)


def changed_dates(spark: SparkSession, root: str) -> DataFrame:
    changes = pos_flattened_changes(spark, root, 2021, 2024)
    return (changes.groupBy(F.col("ORDER_TS_DATE").alias("DATE"))
                   .agg(F.count(F.lit(1)).alias("change_rows"),
                        F.count(F.when(F.col("_change_action") == "INSERT", 1)).alias("inserts")))


def upsert_single_key(spark: SparkSession, root: str,
                      target_stamp: _dt.datetime = _dt.datetime(2024, 1, 1),
                      as_of: _dt.datetime | None = None, target_year: int = 2021,
                      source_year: int = 2022) -> DataFrame:
    """Upsert one delivery year's lines into the current lines of the earlier
    years, write the merged table and read it back."""
    merged = ol.upsert_delivery(read_table(spark, root, "order_detail"), target_year,
                                source_year, target_stamp, as_of)
    return _stored(spark, merged, "upserted_order_lines")


def _all_years(src: inc.Sources) -> int:
    return max(inc.delivery_years(src))


def _named(spark: SparkSession, state: inc.RefreshState) -> inc.RefreshState:
    """Show the refreshed tables under their catalog names."""
    cat.publish_table(spark, cat.ORDERS_TABLE, state.orders_table)
    if state.metrics_table.exists():
        cat.publish_table(spark, cat.METRICS_TABLE, state.metrics_table)
    return state


def orders_update(spark: SparkSession, root: str, as_of: _dt.datetime | None = None,
                  state_dir: str | None = None) -> DataFrame:
    """One orders hop over every delivery from an empty start; returns ORDERS."""
    src = sources(spark, root)
    state = inc.RefreshState(spark, state_dir or new_run_dir(spark, "orders-update"))
    inc.orders_hop(spark, src, state, None, _all_years(src), as_of)
    return _named(spark, state).orders()


def daily_city_metrics_update(spark: SparkSession, root: str, as_of: _dt.datetime | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Orders hop, then the metrics hop over its pending changes."""
    src = sources(spark, root)
    state = inc.RefreshState(spark, state_dir or new_run_dir(spark, "metrics-update"))
    last = _all_years(src)
    inc.orders_hop(spark, src, state, None, last, as_of)
    inc.metrics_hop(spark, src, state, last, as_of)
    return _named(spark, state).metrics()


def metrics_without_stamp(state: inc.RefreshState) -> DataFrame:
    return state.metrics().drop("META_UPDATED_AT")


def incremental_refresh(spark: SparkSession, root: str, as_of: _dt.datetime | None = None,
                        state_dir: str | None = None, mode: str = "recompute") -> DataFrame:
    """Carry each yearly delivery through ORDERS and then the daily metrics."""
    src = sources(spark, root)
    state = inc.RefreshState(spark, state_dir or new_run_dir(spark, "refresh"))
    inc.refresh(spark, src, state, inc.yearly_batches(inc.delivery_years(src)), as_of, mode)
    return metrics_without_stamp(_named(spark, state))


def daily_city_metrics_delta_mode(spark: SparkSession, root: str,
                                  as_of: _dt.datetime | None = None) -> DataFrame:
    """The literal refresh: each batch's change rows alone set a group's sales."""
    return incremental_refresh(spark, root, as_of, mode="delta")


def refresh_status(spark: SparkSession, root: str) -> DataFrame:
    """Refresh everything, then report what each hop has logged about itself."""
    src = sources(spark, root)
    state = inc.RefreshState(spark, new_run_dir(spark, "refresh-status"))
    inc.refresh(spark, src, state, inc.yearly_batches(inc.delivery_years(src)))
    return inc.refresh_status(state)


def dimension_change_refresh(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Carry yearly deliveries and dated dimension changes into ORDERS and the daily metrics."""
    changes = {name: read_table(spark, root, f"{name}_changes") for name in inc.DIMENSION_COLUMNS}
    state = inc.RefreshState(spark, new_run_dir(spark, "dimension-refresh"))
    dr.refresh_with_dimensions(spark, sources(spark, root), changes, state, as_of)
    return metrics_without_stamp(_named(spark, state))


def refresh_cleanup(spark: SparkSession, root: str, report_until: int = 2021) -> DataFrame:
    """Refresh everything, let a report read the changes up to a delivery year, and
    discard the change sets that nobody needs any more."""
    src = sources(spark, root)
    state = inc.RefreshState(spark, new_run_dir(spark, "refresh-cleanup"))
    inc.refresh(spark, src, state, inc.yearly_batches(inc.delivery_years(src)))
    cs.ChangeReader(state, "report").read_until(report_until)
    return cs.clean_up(state, ["report"])


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the version history of each dimension table; returns all versions' days."""
    found = []
    for name in inc.DIMENSION_COLUMNS:
        base, changes = _read(spark, root, [name, f"{name}_changes"])
        history = _stored(spark, version_history(base, changes), f"{name}_history")
        found.append(history.select(F.lit(name).alias("dimension"), F.col(base.columns[0]).alias("id"),
                                    "valid_from", "valid_to", "changed_columns"))
    return _reduce(DataFrame.unionByName, found)


def ingredient_demand(spark: SparkSession, root: str) -> DataFrame:
    return ing.ingredient_demand(_view(spark, root), read_table(spark, root, "menu"))


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    return rst.sales_restatements(*_read(spark, root, POS_INPUTS))


def late_weather_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics whose weather comes month by month, after all sales."""
    src = sources(spark, root)
    state = inc.RefreshState(spark, new_run_dir(spark, "late-weather"))
    lw.refresh_by_month(spark, src, state, first_stamp=_dt.datetime(2019, 1, 1))
    return _named(spark, state).metrics()


def refresh_skip_when_empty(spark: SparkSession, root: str,
                            as_of: _dt.datetime | None = None) -> DataFrame:
    """Refresh everything, then refresh again with nothing new, and report
    per target whether the second run wrote, changed or restamped rows."""
    src = sources(spark, root)
    run = new_run_dir(spark, "refresh-skip")
    state = inc.RefreshState(spark, run)
    batches = inc.yearly_batches(inc.delivery_years(src))
    inc.refresh(spark, src, state, batches, as_of)
    tables = {"orders": (state.orders_table, ["ORDER_DETAIL_ID"]),
              "daily_city_metrics": (state.metrics_table, ["DATE", "CITY_NAME", "COUNTRY_DESC"])}
    before = {name: (table.folders(), table.fingerprints()) for name, (table, _) in tables.items()}
    steps_before = len(state.progress.records())
    inc.refresh(spark, src, state, batches, as_of)
    new_steps = state.progress.records()[steps_before:]
    reports = []
    for name, (table, keys) in tables.items():
        job = "orders" if name == "orders" else "metrics"
        written = any(r["job"] == job and r["step"] == "published" for r in new_steps)
        # Only months with other rows than before are compared row by row.
        (folders, rows), (folders_now, rows_now) = before[name], (table.folders(), table.fingerprints())
        differing = [m for m in {*folders, *folders_now}
                     if folders.get(m) != folders_now.get(m) or rows.get(m) != rows_now.get(m)]
        old, now = (table.read([at[m] for m in differing if m in at]) for at in (folders, folders_now))
        cond = _reduce(lambda a, b: a & b, [old[k].eqNullSafe(now[k]) for k in keys])
        joined = old.alias("o").join(now.alias("n"), cond, "full_outer")
        payload = [c for c in now.columns if c not in keys]
        same = _reduce(lambda a, b: a & b,
                       [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in payload])
        stamp_same = F.col("o.META_UPDATED_AT").eqNullSafe(F.col("n.META_UPDATED_AT"))
        reports.append(joined.agg(
            F.lit(name).alias("table_name"), F.lit(written).alias("written"),
            F.count(F.when(~same, 1)).alias("rows_changed"),
            F.count(F.when(~stamp_same, 1)).alias("stamps_changed")))
    return reports[0].unionByName(reports[1])


def layered_catalog_setup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    view = pos_flattened(spark, root)
    return cat.layered_catalog_setup(spark, warehouse or new_run_dir(spark, "warehouse"), view)


# --- raw schema check ------------------------------------------------------------------


def raw_schema_check(spark: SparkSession, root: str) -> DataFrame:
    return rs.raw_schema_check(spark, {t: read_table(spark, root, t) for t in rs.RAW_SCHEMAS})


# --- weather and sales analytics, sketches and baskets -------------------------------


def weather_sales_correlation(spark: SparkSession, root: str) -> DataFrame:
    return ws.weather_sales_correlation(daily_city_metrics(spark, root))


def rainy_day_sales(spark: SparkSession, root: str) -> DataFrame:
    return ws.rainy_day_sales(daily_city_metrics(spark, root))


def hottest_day_per_city(spark: SparkSession, root: str) -> DataFrame:
    return ws.hottest_day_per_city(daily_city_weather(spark, root))


def sales_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    return ws.sales_weather_regression(daily_city_metrics(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_distinct_customers(*_read(spark, root, ["order_header", "truck"]))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_order_total_quantiles(*_read(spark, root, ["order_header", "truck"]))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_top_items(_current_lines(spark, root))


def item_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    return bk.item_pair_affinity(_view(spark, root), read_table(spark, root, "menu"))


def copurchase_components(spark: SparkSession, root: str) -> DataFrame:
    return bk.copurchase_components(_view(spark, root), read_table(spark, root, "menu"))


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fc.daily_sales_forecast(daily_city_metrics(spark, root), daily_city_weather(spark, root))


def city_clusters(spark: SparkSession, root: str) -> DataFrame:
    return fc.city_clusters(daily_city_metrics(spark, root))


def quantity_plus_one(spark: SparkSession, root: str) -> DataFrame:
    """Apply the SQL-registered increment function to each current line."""
    register_sql_functions(spark, ["plus_one"])
    lines = _current_lines(spark, root)
    return lines.select("order_detail_id", "quantity",
                        call_by_name("plus_one", "quantity").alias("quantity_plus_one"))


def analytics_functions(spark: SparkSession, root: str) -> DataFrame:
    """Store the conversion functions and apply them to all values they are for."""
    return cv.converted_values(read_table(spark, root, "history_day"), _read(spark, root, USER_INPUTS))


def lines_waiting_for_header(spark: SparkSession, root: str) -> DataFrame:
    return dlr.lines_waiting_for_header(*_read(spark, root, ["order_detail", "order_header"]))


def delivery_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """View changes per delivery year, applied in year order."""
    src = sources(spark, root)
    years = inc.delivery_years(src)
    return dlr.delivery_change_summary(inc.view_changes(src, None, max(years), by_delivery=True), years)
