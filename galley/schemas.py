"""Declared schemas of the harmonized and analytics tables."""

from __future__ import annotations

from pyspark.sql import types as T

_D4 = T.DecimalType(18, 4)

ORDERS_SCHEMA = T.StructType([
    T.StructField("ORDER_ID", T.LongType()),
    T.StructField("TRUCK_ID", T.LongType()),
    T.StructField("ORDER_TS", T.TimestampNTZType()),
    T.StructField("ORDER_TS_DATE", T.DateType()),
    T.StructField("ORDER_DETAIL_ID", T.LongType()),
    T.StructField("LINE_NUMBER", T.IntegerType()),
    T.StructField("TRUCK_BRAND_NAME", T.StringType()),
    T.StructField("MENU_TYPE", T.StringType()),
    T.StructField("PRIMARY_CITY", T.StringType()),
    T.StructField("REGION", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("FRANCHISE_FLAG", T.IntegerType()),
    T.StructField("FRANCHISE_ID", T.LongType()),
    T.StructField("FRANCHISEE_FIRST_NAME", T.StringType()),
    T.StructField("FRANCHISEE_LAST_NAME", T.StringType()),
    T.StructField("LOCATION_ID", T.LongType()),
    T.StructField("MENU_ITEM_ID", T.LongType()),
    T.StructField("MENU_ITEM_NAME", T.StringType()),
    T.StructField("QUANTITY", T.IntegerType()),
    T.StructField("UNIT_PRICE", _D4),
    T.StructField("PRICE", _D4),
    T.StructField("ORDER_AMOUNT", _D4),
    T.StructField("ORDER_TAX_AMOUNT", _D4),
    T.StructField("ORDER_DISCOUNT_AMOUNT", _D4),
    T.StructField("ORDER_TOTAL", _D4),
    T.StructField("META_UPDATED_AT", T.TimestampNTZType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("DATE", T.DateType()),
    T.StructField("CITY_NAME", T.StringType()),
    T.StructField("COUNTRY_DESC", T.StringType()),
    T.StructField("DAILY_SALES", T.DecimalType(38, 4)),
    T.StructField("AVG_TEMPERATURE_FAHRENHEIT", T.DecimalType(38, 2)),
    T.StructField("AVG_TEMPERATURE_CELSIUS", T.DecimalType(38, 2)),
    T.StructField("AVG_PRECIPITATION_INCHES", T.DecimalType(38, 2)),
    T.StructField("AVG_PRECIPITATION_MILLIMETERS", T.DecimalType(38, 2)),
    T.StructField("MAX_WIND_SPEED_100M_MPH", T.DecimalType(38, 2)),
    T.StructField("META_UPDATED_AT", T.TimestampNTZType()),
])

# The storage schema the metrics were first declared with: sales as text and
# the weather metrics as whole numbers.
METRICS_LITERAL_SCHEMA = T.StructType(
    [METRICS_SCHEMA["DATE"], METRICS_SCHEMA["CITY_NAME"], METRICS_SCHEMA["COUNTRY_DESC"],
     T.StructField("DAILY_SALES", T.StringType())]
    + [T.StructField(f.name, T.DecimalType(38, 0)) for f in METRICS_SCHEMA.fields[4:9]]
    + [METRICS_SCHEMA["META_UPDATED_AT"]])
