"""Hand-computed cases of dated versions, franchise statements, cohorts and stored functions."""

import datetime as dt
from decimal import Decimal

from galley.functions.registry import create_analytics_functions
from galley.plans.franchise_statement import franchise_statement
from galley.plans.retention import customer_retention_cohorts

DAY = dt.date


def test_lines_are_booked_to_the_owner_and_cost_of_their_day(spark):
    money = "decimal(18,4)"
    lines = spark.createDataFrame(
        [(1, 10, 7, None, 0, 2, Decimal(5), Decimal(10), 2020), (2, 10, 7, None, 1, 1, Decimal(5), Decimal(5), 2020),
         (3, 11, 7, None, 0, -1, Decimal(5), Decimal(-5), 2020), (4, 12, 7, None, 0, 1, Decimal(5), Decimal(5), 2020),
         (5, 10, 7, None, 2, 1, Decimal(5), None, 2020)],
        f"order_detail_id long, order_id long, menu_item_id long, discount_id string, line_number int, quantity int, "
        f"unit_price {money}, price {money}, year int")
    headers = spark.createDataFrame(
        [(10, 1, dt.datetime(2020, 1, 31, 23, 59)), (11, 1, dt.datetime(2020, 2, 1)), (12, 1, None)],
        "order_id long, truck_id long, order_ts timestamp_ntz")
    truck = spark.createDataFrame([(1, 100)], "truck_id long, franchise_id long")
    moved = spark.createDataFrame([(1, None, DAY(2020, 2, 1), False)],
                                  "truck_id long, franchise_id long, changed_on date, removed boolean")
    menu = spark.createDataFrame([(1, 7, Decimal(2)), (2, 7, Decimal(3))],
                                 f"menu_id long, menu_item_id long, cost_of_goods_usd {money}")
    # From February on, only the second row has the item.
    dropped = spark.createDataFrame([(1, 7, Decimal(2), DAY(2020, 2, 1), True)], f"menu_id long, menu_item_id long, "
                                    f"cost_of_goods_usd {money}, changed_on date, removed boolean")
    got = {tuple(r) for r in franchise_statement(lines, headers, truck, moved, menu, dropped).collect()}
    assert got == {(100, DAY(2020, 1, 1), 1, Decimal(15), Decimal(6), Decimal(9)),
                   (None, DAY(2020, 2, 1), 1, Decimal(-5), Decimal(-3), Decimal(-2))}


def test_customers_are_followed_from_their_first_month(spark):
    at = dt.datetime
    orders = [(1, 1, at(2020, 1, 31)), (1, 1, at(2020, 1, 31)), (2, 1, at(2020, 1, 2)), (3, 1, at(2020, 3, 1)),
              (4, 2, at(2020, 1, 5)), (5, None, at(2020, 1, 1)), (6, 2, None)]
    headers = spark.createDataFrame(orders, "order_id long, customer_id long, order_ts timestamp_ntz")
    got = {tuple(r) for r in customer_retention_cohorts(headers).collect()}
    assert got == {(DAY(2020, 1, 1), 0, 2, 2, 1.0), (DAY(2020, 1, 1), 2, 2, 1, 0.5)}


def test_stored_functions_are_found_by_other_sessions(spark):
    create_analytics_functions(spark)
    create_analytics_functions(spark)
    row = spark.newSession().sql("SELECT analytics.fahrenheit_to_celsius_udf(212), analytics.inch_to_millimeter_udf(0.25),"
                                 " analytics.salary_to_tl(101), analytics.salary_to_tl(null)").first()
    assert tuple(row) == (Decimal("100.0001"), Decimal("6.35"), 3030, None)
