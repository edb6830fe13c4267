"""Expected schemas of the delivered raw tables, as Spark SQL type names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = "decimal(18,4)"
_TEMP = "decimal(5,1)"
_INCH = "decimal(5,2)"

# Column -> type of each raw table, in file order.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "country": [("country_id", "bigint"), ("country", "string"), ("iso_currency", "string"),
                ("iso_country", "string"), ("city_id", "bigint"), ("city", "string"),
                ("city_population", "bigint")],
    "franchise": [("franchise_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                  ("city", "string"), ("country", "string"), ("e_mail", "string"),
                  ("phone_number", "string")],
    "truck": [("truck_id", "bigint"), ("menu_type_id", "bigint"), ("primary_city", "string"),
              ("region", "string"), ("iso_region", "string"), ("country", "string"),
              ("iso_country_code", "string"), ("franchise_flag", "int"), ("vehicle_year", "int"),
              ("make", "string"), ("model", "string"), ("ev_flag", "int"),
              ("franchise_id", "bigint"), ("truck_opening_date", "date")],
    "locations": [("location_id", "bigint"), ("placekey", "string"), ("location_name", "string"),
                  ("city", "string"), ("region", "string"), ("iso_country_code", "string"),
                  ("country", "string")],
    "menu": [("menu_id", "bigint"), ("menu_type_id", "bigint"), ("menu_type", "string"),
             ("truck_brand_name", "string"), ("menu_item_id", "bigint"),
             ("menu_item_name", "string"), ("item_category", "string"),
             ("item_subcategory", "string"), ("cost_of_goods_usd", _MONEY),
             ("sale_price_usd", _MONEY), ("menu_item_health_metrics_obj", "string")],
    "postal_codes": [("postal_code", "string"), ("country", "string"), ("city_name", "string")],
    "history_day": [("date_valid_std", "date"), ("postal_code", "string"), ("country", "string"),
                    ("avg_temperature_air_2m_f", _TEMP), ("min_temperature_air_2m_f", _TEMP),
                    ("max_temperature_air_2m_f", _TEMP), ("avg_humidity_relative_2m_pct", _TEMP),
                    ("tot_precipitation_in", _INCH), ("tot_snowfall_in", _INCH),
                    ("max_wind_speed_100m_mph", _TEMP)],
    "order_header": [("order_id", "bigint"), ("truck_id", "bigint"), ("location_id", "bigint"),
                     ("customer_id", "bigint"), ("discount_id", "string"),
                     ("order_channel", "string"), ("order_ts", "timestamp_ntz"),
                     ("order_currency", "string"), ("order_amount", _MONEY),
                     ("order_tax_amount", _MONEY), ("order_discount_amount", _MONEY),
                     ("order_total", _MONEY), ("year", "int")],
    "order_detail": [("order_detail_id", "bigint"), ("order_id", "bigint"),
                     ("menu_item_id", "bigint"), ("discount_id", "string"), ("line_number", "int"),
                     ("quantity", "int"), ("unit_price", _MONEY), ("price", _MONEY),
                     ("year", "int")],
}
_USER = [("id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
         ("gender", "string"), ("ip_address", "string"), ("country", "string"),
         ("birthdate", "string"), ("salary", "double"), ("title", "string"),
         ("comments", "string"), ("registration_dttm", "timestamp_ntz")]
RAW_SCHEMAS["user_detail"] = _USER
RAW_SCHEMAS["user_detail_2"] = _USER

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


class RawSchemaError(ValueError):
    """A delivered table does not have its expected columns and types."""


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def data_type(name: str) -> T.DataType:
    """The Spark type of a type name used in the raw schemas."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def expected_struct(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, data_type(t)) for c, t in RAW_SCHEMAS[table]])


def schema_check_rows(table: str, found: T.StructType) -> list[tuple]:
    """One row per expected column (and per unexpected column) of ``table``."""
    by_name = {f.name.lower(): f.dataType.simpleString() for f in found.fields}
    rows = []
    for column, expected in RAW_SCHEMAS[table]:
        got = by_name.pop(column, None)
        rows.append((table, column, expected, got, got == expected))
    for column, got in by_name.items():
        rows.append((table, column, None, got, False))
    return rows


def raw_schema_check(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Compare each delivered table's schema (from its file footers) with the
    expected raw schema."""
    rows = [r for name, df in frames.items() for r in schema_check_rows(name, df.schema)]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def require_raw_schema(table: str, found: T.StructType) -> None:
    bad = [r for r in schema_check_rows(table, found) if not r[4]]
    if bad:
        raise RawSchemaError(f"{table}: columns not as expected: {bad}")


def raw_schema_check_sql() -> str:
    """Every expected column found with its expected type, as a VALUES query."""
    rows = [f"('{t}', '{c}', '{ty}', '{ty}', true)" for t, cols in RAW_SCHEMAS.items()
            for c, ty in cols]
    return ("SELECT * FROM (VALUES " + ", ".join(rows)
            + ") t(table_name, column_name, expected_type, found_type, ok)")
