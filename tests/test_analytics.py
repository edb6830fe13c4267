"""Sketches within their error bounds, fits and components against
brute-force versions, and the forecast's held-out accuracy."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from galley import jobs
from galley.plans import forecast as fc
from galley.plans.flattened import CURRENT_HEADERS_SQL, FLATTENED_VIEW_SQL
from tests.helpers import duck


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_distinct_customer_estimates_within_bounds(spark, odd):
    got = {(r.country, r.month): r.customers_est
           for r in jobs.approx_distinct_customers(spark, odd).collect()}
    exact = dict(((c, m), n) for c, m, n in duck(odd).execute(f"""
        WITH h AS ({CURRENT_HEADERS_SQL})
        SELECT t.country, CAST(date_trunc('month', h.order_ts) AS DATE), count(DISTINCT h.customer_id)
        FROM h JOIN truck t ON h.truck_id = t.truck_id
        WHERE h.customer_id IS NOT NULL AND h.order_ts IS NOT NULL GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_total_quantiles_within_rank_bounds(spark, odd):
    totals = defaultdict(list)
    for country, total in duck(odd).execute(f"""
            WITH h AS ({CURRENT_HEADERS_SQL})
            SELECT t.country, CAST(h.order_total AS DOUBLE) FROM h JOIN truck t ON h.truck_id = t.truck_id
            """).fetchall():
        totals[country].append(total)
    for row in jobs.approx_order_total_quantiles(spark, odd).collect():
        values = sorted(totals[row.country])
        assert row.orders == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values[max(0, math.ceil((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, math.ceil((q + 0.01) * len(values)) - 1)]
            assert lo <= got <= hi


def test_regression_matches_least_squares(spark, data_root):
    root = f"{data_root}/sf0.01"
    metrics = jobs.daily_city_metrics(spark, root).where(
        F.col("DATE").isNotNull() & F.col("AVG_TEMPERATURE_FAHRENHEIT").isNotNull()
        & F.col("AVG_PRECIPITATION_INCHES").isNotNull()).collect()
    by_city = defaultdict(list)
    for r in metrics:
        by_city[(r.CITY_NAME, r.COUNTRY_DESC)].append(
            (float(r.DAILY_SALES), float(r.AVG_TEMPERATURE_FAHRENHEIT),
             float(r.AVG_PRECIPITATION_INCHES)))
    fitted = {(r.city_name, r.country_desc): r for r in jobs.sales_weather_regression(spark, root).collect()}
    assert fitted
    for key, row in fitted.items():
        data = np.array(by_city[key])
        X = np.column_stack([np.ones(len(data)), data[:, 1], data[:, 2]])
        coef, *_ = np.linalg.lstsq(X, data[:, 0], rcond=None)
        resid = data[:, 0] - X @ coef
        r2 = 1 - (resid @ resid) / ((data[:, 0] - data[:, 0].mean()) ** 2).sum()
        assert row.days == len(data)
        assert np.allclose([row.intercept, row.coef_temperature, row.coef_precipitation, row.r2],
                           [coef[0], coef[1], coef[2], r2], rtol=1e-6, atol=1e-6)


def test_components_match_union_find(spark, data_root):
    root = f"{data_root}/sf0.001"
    con = duck(root)
    pairs = con.execute(f"""
        WITH v AS ({FLATTENED_VIEW_SQL}), oi AS (SELECT DISTINCT ORDER_ID, MENU_ITEM_ID FROM v)
        SELECT a.MENU_ITEM_ID, b.MENU_ITEM_ID, count(*) FROM oi a JOIN oi b
          ON a.ORDER_ID = b.ORDER_ID AND a.MENU_ITEM_ID < b.MENU_ITEM_ID GROUP BY 1, 2""").fetchall()
    orders, = con.execute(f"SELECT count(DISTINCT ORDER_ID) FROM ({FLATTENED_VIEW_SQL})").fetchone()
    items = [r[0] for r in con.execute(f"SELECT DISTINCT MENU_ITEM_ID FROM ({FLATTENED_VIEW_SQL})").fetchall()]
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, n in pairs:
        if n >= math.ceil(0.002 * orders):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for i in items:
        members[find(i)].append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.menu_item_id: (r.component_id, r.component_size)
           for r in jobs.copurchase_components(spark, root).collect()}
    assert got == want


def _made_up_metrics(spark, days=140):
    """Made-up daily sales with a weekly pattern and a warm-weather effect."""
    start = dt.date(2022, 1, 1)
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        temp = 50 + 20 * math.sin(i / 20)
        sales = 100 + 15 * d.isoweekday() + 2 * (temp - 50)
        rows.append((d, "Testville", "Nowhere", Decimal(f"{sales:.4f}"), Decimal(f"{temp:.2f}")))
    return spark.createDataFrame(
        rows, "DATE date, CITY_NAME string, COUNTRY_DESC string, DAILY_SALES decimal(38,4), "
              "AVG_TEMPERATURE_FAHRENHEIT decimal(38,2)")


def test_forecast_holds_out_well(spark):
    metrics = _made_up_metrics(spark)
    cutoff = dt.date(2022, 1, 1) + dt.timedelta(days=111)
    history = metrics.where(F.col("DATE") <= cutoff)
    future = {r.DATE: float(r.DAILY_SALES) for r in metrics.where(F.col("DATE") > cutoff).collect()}
    fcst = fc.daily_sales_forecast(history, metrics, horizon=28, lookback_weeks=4).collect()
    assert len(fcst) == 28
    errors = [abs(r.forecast_sales - future[r.date]) for r in fcst]
    flat = float(np.mean([float(r.DAILY_SALES) for r in history.collect()]))
    flat_errors = [abs(flat - future[r.date]) for r in fcst]
    assert np.mean(errors) < 0.5 * np.mean(flat_errors)


def test_city_segments_assign_each_city_its_nearest_centre(spark, data_root):
    metrics = jobs.daily_city_metrics(spark, f"{data_root}/sf0.01")
    model, assigned = fc.fit_city_segments(fc.city_features(metrics), k=3, seed=7)
    centres = [np.array(c) for c in model.stages[-1].clusterCenters()]
    rows = assigned.collect()
    assert len(rows) == metrics.select("CITY_NAME", "COUNTRY_DESC").distinct().count()
    for r in rows:
        point = np.array(r.scaled.toArray())
        dists = [np.linalg.norm(point - c) for c in centres]
        assert r._cluster == int(np.argmin(dists))
