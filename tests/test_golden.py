"""Hand-computed cases: metrics, rounding, conversions and stamps."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from galley.functions import (
    batch_stamps,
    fahrenheit_to_celsius,
    inch_to_millimeter,
    register_sql_functions,
    salary_fixed_rate,
    salary_rounded_rate,
    to_whole_number,
)
from galley.plans import metrics as mt
from galley.plans.flattened import order_line_quarantine, pos_flattened
from tests.frames import GOLDEN_METRICS, golden_tables
from tests.helpers import diff_rows, spark_rows

POS = ["order_detail", "order_header", "truck", "franchise", "locations", "menu"]
WEATHER = ["history_day", "postal_codes", "country"]


def test_golden_daily_city_metrics(spark):
    t = golden_tables(spark)
    got = mt.daily_city_metrics(*[t[n] for n in POS + WEATHER])
    assert diff_rows(spark_rows(got), GOLDEN_METRICS) == ""


def test_golden_view_keeps_sellable_lines(spark):
    t = golden_tables(spark)
    view = pos_flattened(*[t[n] for n in POS])
    assert sorted(r.ORDER_DETAIL_ID for r in view.collect()) == [1, 2, 3, 4]
    reasons = {r.order_detail_id: r.reason for r in order_line_quarantine(*[t[n] for n in POS]).collect()}
    assert reasons == {5: "no_franchise", 6: "no_menu_item"}


def test_golden_literal_schema(spark):
    t = golden_tables(spark)
    lit = mt.metrics_literal(mt.daily_city_metrics(*[t[n] for n in POS + WEATHER]))
    row = lit.where("CITY_NAME = 'Boston' AND DATE = DATE'2021-03-01'").collect()[0]
    assert row.DAILY_SALES == "15.5000"
    assert [row[i] for i in range(4, 9)] == [Decimal(55), Decimal(13), Decimal(0), Decimal(4),
                                             Decimal(20)]


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x"))).collect()[0][0]


def test_rounding_int_cast(spark):
    for value, want in [(2.5, 3), (-2.5, -3), (2.4, 2), (None, None)]:
        assert _one(spark, to_whole_number, value, "double") == want


def test_salary_fixed_rate(spark):
    for value, want in [(100.5, 3030), (100000000.0, 3000000000), (None, None)]:
        assert _one(spark, salary_fixed_rate, value, "double") == want


def test_fahrenheit_to_celsius(spark):
    cases = [("32", "0.0000"), ("98.6", "37.0000"), ("-40", "-40.0000"), ("212", "100.0001")]
    for value, want in cases:
        assert _one(spark, fahrenheit_to_celsius, Decimal(value), "decimal(5,1)") == Decimal(want)
    assert _one(spark, fahrenheit_to_celsius, None, "decimal(5,1)") is None


def test_inch_to_millimeter(spark):
    for value, want in [("1", "25.4000"), ("0.25", "6.3500")]:
        assert _one(spark, inch_to_millimeter, Decimal(value), "decimal(5,2)") == Decimal(want)


def test_salary_rounded_rate_examples(spark):
    for value, want in [(100.0, 2882.0), (0.25, 7.21), (1.25, 36.02), (2.75, 79.25), (None, None)]:
        assert _one(spark, salary_rounded_rate, value, "double") == want


def test_salary_rounded_rate_matches_python_rounding(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(0, 200000), 2) for _ in range(20000)]
    values += [k / 100 for k in range(0, 20000, 7)] + [-v for v in values[:500]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(salary_rounded_rate("x")).collect()]
    want = [round(v * 28.82, 2) for v in values]
    assert got == want


def test_batch_stamps(spark):
    stamps = batch_stamps(dt.datetime(2024, 3, 3, 8, 9, 10))
    row = spark.range(1).select(stamps["P_DATE"], stamps["P_TIME"]).collect()[0]
    assert tuple(row) == ("2024-02-27", "08:09:10")


def test_sql_functions_are_callable_by_name(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT plus_one(-3) AS a, plus_one(CAST(NULL AS INT)) AS b, "
                    "fahrenheit_to_celsius(212) AS c, inch_to_millimeter(0.25) AS d, "
                    "salary_to_second_currency(100.5) AS e").collect()[0]
    assert tuple(row) == (-2, None, Decimal("100.0001"), Decimal("6.3500"), 3030)


def test_python_function_registered_by_name(spark):
    from galley.functions.registry import register_python_function

    register_python_function(spark, "add_one_py", lambda x: None if x is None else x + 1, "int")
    rows = spark.sql("SELECT add_one_py(id) AS v FROM VALUES (1), (NULL), (-3) AS t(id)").collect()
    assert sorted([r.v for r in rows], key=lambda v: (v is None, v)) == [-2, 2, None]


def test_join_with_suffix_renames_right_clashes(spark):
    from galley.operators.joins import join_with_suffix

    trucks = spark.createDataFrame([(10, 1, "Boston", "US")],
                                   "TRUCK_ID bigint, FRANCHISE_ID bigint, CITY string, COUNTRY string")
    franchise = spark.createDataFrame([(1, "Ann", "Canada")],
                                      "franchise_id bigint, FIRST_NAME string, country string")
    joined = join_with_suffix(trucks, franchise, [("FRANCHISE_ID", "franchise_id")], "_f")
    assert joined.columns == ["TRUCK_ID", "FRANCHISE_ID", "CITY", "COUNTRY", "franchise_id_f",
                              "FIRST_NAME", "country_f"]
    row = joined.collect()[0]
    assert row.COUNTRY == "US" and row.country_f == "Canada"


def test_union_keeps_each_distinct_user_row_once(spark):
    """Made-up users: one row in both extracts, a repeat within one extract,
    and two rows that differ only in id."""
    from tests.frames import frame
    from galley.plans.users import union_user_detail

    base = {"first_name": "Ana", "last_name": "Ruiz", "email": "", "salary": 100.5,
            "registration_dttm": dt.datetime(2020, 1, 1, 12, 0)}
    first = frame(spark, "user_detail", [dict(base, id=1), dict(base, id=1), dict(base, id=2)])
    second = frame(spark, "user_detail_2", [dict(base, id=1),
                                            dict(base, id=3, salary=None, email="A@X.example")])
    rows = union_user_detail(first, second, dt.datetime(2024, 3, 3, 8, 9, 10)).collect()
    assert len(rows) == 3
    assert sorted((r.SALARY_TL is None, r.EMAIL) for r in rows) == [(False, ""), (False, ""),
                                                                  (True, "A@X.example")]
    assert {r.SALARY_TL for r in rows if r.SALARY_TL is not None} == {3030}
    assert {(r.P_DATE, r.P_TIME) for r in rows} == {("2024-02-27", "08:09:10")}
