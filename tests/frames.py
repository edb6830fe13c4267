"""Small hand-built raw tables for golden cases. All rows are made up for
the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from galley.sources.raw_schemas import expected_struct


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A frame with the raw schema of ``table``; unset columns are null."""
    schema = expected_struct(table)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The daily-metrics golden case: two trucks that sell, one without a
    franchisee, a line whose menu item is unknown, a null price, an order
    just before midnight, and weather for an area of another country."""
    t = {}
    t["franchise"] = frame(spark, "franchise", [
        {"franchise_id": 1, "first_name": "Ann", "last_name": "Lee", "country": "Canada"},
        {"franchise_id": 2, "first_name": "Bo", "last_name": "Ng", "country": "France"}])
    t["truck"] = frame(spark, "truck", [
        {"truck_id": 10, "franchise_id": 1, "primary_city": "Boston", "country": "United States",
         "region": "MA", "franchise_flag": 1, "iso_country_code": "US", "menu_type_id": 1},
        {"truck_id": 20, "franchise_id": 2, "primary_city": "Paris", "country": "France",
         "region": "IDF", "franchise_flag": 1, "iso_country_code": "FR", "menu_type_id": 1},
        {"truck_id": 30, "franchise_id": None, "primary_city": "Boston",
         "country": "United States", "region": "MA", "franchise_flag": 0,
         "iso_country_code": "US", "menu_type_id": 1}])
    t["locations"] = frame(spark, "locations", [
        {"location_id": 100, "country": "Elsewhere", "location_name": "Corner", "city": "Boston"}])
    t["menu"] = frame(spark, "menu", [
        {"menu_item_id": 7, "menu_id": 1, "menu_type_id": 1, "menu_type": "Tacos",
         "truck_brand_name": "Taco Town", "menu_item_name": "Taco", "cost_of_goods_usd": D(1),
         "sale_price_usd": D(3)}])
    t["order_header"] = frame(spark, "order_header", [
        {"order_id": 1, "truck_id": 10, "location_id": 100, "order_ts": ts("2021-03-01 10:00:00"),
         "year": 2021, "order_amount": D(0), "order_total": D(0), "order_channel": "Walk-up"},
        {"order_id": 2, "truck_id": 10, "location_id": 100, "order_ts": ts("2021-03-01 23:59:59"),
         "year": 2021, "order_amount": D(0), "order_total": D(0), "order_channel": "Walk-up"},
        {"order_id": 3, "truck_id": 20, "location_id": 100, "order_ts": ts("2021-03-01 12:00:00"),
         "year": 2021, "order_amount": D(0), "order_total": D(0), "order_channel": "Walk-up"},
        {"order_id": 4, "truck_id": 10, "location_id": 100, "order_ts": ts("2021-03-02 00:00:00"),
         "year": 2021, "order_amount": D(0), "order_total": D(0), "order_channel": "Walk-up"},
        {"order_id": 5, "truck_id": 30, "location_id": 100, "order_ts": ts("2021-03-01 09:00:00"),
         "year": 2021, "order_amount": D(0), "order_total": D(0), "order_channel": "Walk-up"}])
    t["order_detail"] = frame(spark, "order_detail", [
        line(1, 1, 7, "10.00"), line(2, 2, 7, "5.50"), line(3, 3, 7, None),
        line(4, 4, 7, "8.00"), line(5, 5, 7, "99.00"), line(6, 1, 9, "77.00")])
    t["country"] = frame(spark, "country", [
        {"country": "United States", "iso_country": "US", "city": "Boston", "country_id": 1,
         "iso_currency": "USD", "city_id": 1, "city_population": 650000},
        {"country": "France", "iso_country": "FR", "city": "Paris", "country_id": 2,
         "iso_currency": "EUR", "city_id": 2, "city_population": 2100000}])
    t["postal_codes"] = frame(spark, "postal_codes", [
        {"postal_code": "02101", "country": "US", "city_name": "Boston"},
        {"postal_code": "02102", "country": "US", "city_name": "Boston"},
        {"postal_code": "02101", "country": "FR", "city_name": "Lyon"}])
    t["history_day"] = frame(spark, "history_day", [
        weather("2021-03-01", "02101", "US", "50.0", "0.10", "12.5"),
        weather("2021-03-01", "02102", "US", "59.0", "0.25", "20.1"),
        weather("2021-03-01", "02101", "FR", "99.0", "9.00", "99.0"),
        weather("2021-03-02", "02101", "US", "32.0", None, "5.0"),
        weather("2021-03-03", "02101", "US", "68.0", "0.00", "1.0")])
    return t


def line(detail_id: int, order_id: int, item: int, price: str | None, year: int = 2021,
         quantity: int = 1) -> dict:
    return {"order_detail_id": detail_id, "order_id": order_id, "menu_item_id": item,
            "line_number": 0, "quantity": quantity, "unit_price": D(price) if price else D(0),
            "price": D(price), "year": year}


def weather(day: str, code: str, country: str, f: str, inches: str | None, wind: str) -> dict:
    return {"date_valid_std": dt.date.fromisoformat(day), "postal_code": code, "country": country,
            "avg_temperature_air_2m_f": D(f), "tot_precipitation_in": D(inches),
            "max_wind_speed_100m_mph": D(wind)}


GOLDEN_METRICS = [
    (dt.date(2021, 3, 1), "Boston", "United States", D("15.5000"), D("54.50"), D("12.50"),
     D("0.18"), D("4.45"), D("20.1")),
    (dt.date(2021, 3, 1), "Paris", "France", D("0.0000"), None, None, None, None, None),
    (dt.date(2021, 3, 2), "Boston", "United States", D("8.0000"), D("32.00"), D("0.00"), None,
     None, D("5.0")),
]
