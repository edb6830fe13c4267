"""Reading the delivered raw tables.

A table is one Parquet file or a folder of Parquet files named
``<root>/<name>.parquet``. Reading is lazy: Catalyst prunes columns and
pushes filters into the scan of whatever the plan finally needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The point-of-sale tables, the two user extracts and the two weather tables.
POS_TABLES = ["country", "franchise", "locations", "menu", "truck", "order_header", "order_detail"]
USER_TABLES = ["user_detail", "user_detail_2"]
WEATHER_TABLES = ["postal_codes", "history_day"]
RAW_TABLE_NAMES = POS_TABLES + USER_TABLES + WEATHER_TABLES


# File streams skip files much older than the newest one they have read, unless
# told otherwise. Deliveries may bring old files late.
ANY_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
