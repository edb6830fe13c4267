"""Daily city sales and the flagship daily city metrics.

Sales are summed per (order date, truck city, truck country) over the
flattened view; the weather of the same date, city and full country name is
attached with a left join, so a city without weather keeps its sales and gets
five nulls. Both sides are aggregated before they meet, which keeps the join
small at any order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.operators.upsert import conform_to_schema

from galley.plans.flattened import FLATTENED_VIEW_SQL, pos_flattened
from galley.schemas import METRICS_LITERAL_SCHEMA
from galley.plans.weather import (
    DAILY_CITY_WEATHER_SQL,
    WEATHER_METRIC_COLUMNS,
    daily_city_weather,
)

METRIC_KEYS = ["DATE", "CITY_NAME", "COUNTRY_DESC"]
SALES_TYPE = "decimal(38,4)"
METRICS_COLUMNS = METRIC_KEYS + ["DAILY_SALES"] + WEATHER_METRIC_COLUMNS


def sales_by_group(view: DataFrame) -> DataFrame:
    """DAILY_SALES per (ORDER_TS_DATE, PRIMARY_CITY, COUNTRY) of view rows.

    Null prices are ignored and an all-null group sums to 0; null keys form
    their own groups."""
    return (view.groupBy(F.col("ORDER_TS_DATE").alias("DATE"),
                         F.col("PRIMARY_CITY").alias("CITY_NAME"),
                         F.col("COUNTRY").alias("COUNTRY_DESC"))
                .agg(F.coalesce(F.sum("PRICE"), F.lit(0)).cast(SALES_TYPE).alias("DAILY_SALES")))


def attach_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of sales groups to weather on exact (null-never-equal) keys."""
    return sales.join(weather, METRIC_KEYS, "left").select(*METRICS_COLUMNS)


def daily_city_sales(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame,
                     franchise: DataFrame, locations: DataFrame, menu: DataFrame) -> DataFrame:
    view = pos_flattened(order_detail, order_header, truck, franchise, locations, menu)
    return sales_by_group(view)


def daily_city_metrics(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame,
                       franchise: DataFrame, locations: DataFrame, menu: DataFrame,
                       history_day: DataFrame, postal_codes: DataFrame,
                       country: DataFrame) -> DataFrame:
    """Flagship: daily sales per truck city and country beside that day's weather."""
    sales = daily_city_sales(order_detail, order_header, truck, franchise, locations, menu)
    return attach_weather(sales, daily_city_weather(history_day, postal_codes, country))


def metrics_literal(metrics: DataFrame) -> DataFrame:
    """Metrics in the declared storage schema: sales as four-place text,
    weather as whole numbers (casting a decimal to scale 0 rounds half away
    from zero)."""
    literal = T.StructType([f for f in METRICS_LITERAL_SCHEMA.fields if f.name != "META_UPDATED_AT"])
    return conform_to_schema(metrics.withColumn("DAILY_SALES",
                                                F.col("DAILY_SALES").cast(SALES_TYPE)), literal)


def metrics_preview(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` metric rows by key, nulls first (a top-n report)."""
    return metrics.orderBy(*[F.col(k).asc_nulls_first() for k in METRIC_KEYS]).limit(n)


DAILY_CITY_SALES_SQL = f"""
WITH v AS ({FLATTENED_VIEW_SQL})
SELECT ORDER_TS_DATE AS DATE, PRIMARY_CITY AS CITY_NAME, COUNTRY AS COUNTRY_DESC,
       CAST(coalesce(sum(PRICE), 0) AS DECIMAL(38,4)) AS DAILY_SALES
FROM v GROUP BY 1, 2, 3
"""

DAILY_CITY_METRICS_SQL = f"""
WITH s AS ({DAILY_CITY_SALES_SQL}),
     w AS ({DAILY_CITY_WEATHER_SQL})
SELECT s.DATE, s.CITY_NAME, s.COUNTRY_DESC, s.DAILY_SALES,
       w.AVG_TEMPERATURE_FAHRENHEIT, w.AVG_TEMPERATURE_CELSIUS, w.AVG_PRECIPITATION_INCHES,
       w.AVG_PRECIPITATION_MILLIMETERS, w.MAX_WIND_SPEED_100M_MPH
FROM s LEFT JOIN w ON s.DATE = w.DATE AND s.CITY_NAME = w.CITY_NAME AND s.COUNTRY_DESC = w.COUNTRY_DESC
"""

DAILY_CITY_METRICS_LITERAL_SQL = f"""
WITH m AS ({DAILY_CITY_METRICS_SQL})
SELECT DATE, CITY_NAME, COUNTRY_DESC, CAST(DAILY_SALES AS VARCHAR) AS DAILY_SALES,
  CAST(round(AVG_TEMPERATURE_FAHRENHEIT, 0) AS DECIMAL(38,0)) AS AVG_TEMPERATURE_FAHRENHEIT,
  CAST(round(AVG_TEMPERATURE_CELSIUS, 0) AS DECIMAL(38,0)) AS AVG_TEMPERATURE_CELSIUS,
  CAST(round(AVG_PRECIPITATION_INCHES, 0) AS DECIMAL(38,0)) AS AVG_PRECIPITATION_INCHES,
  CAST(round(AVG_PRECIPITATION_MILLIMETERS, 0) AS DECIMAL(38,0)) AS AVG_PRECIPITATION_MILLIMETERS,
  CAST(round(MAX_WIND_SPEED_100M_MPH, 0) AS DECIMAL(38,0)) AS MAX_WIND_SPEED_100M_MPH
FROM m
"""

METRICS_PREVIEW_SQL = f"""
WITH m AS ({DAILY_CITY_METRICS_SQL})
SELECT * FROM m ORDER BY DATE NULLS FIRST, CITY_NAME NULLS FIRST,
  COUNTRY_DESC NULLS FIRST LIMIT 10
"""
