"""The whole flow: load deliveries, publish the harmonized views, refresh ORDERS and the daily metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.plans import catalog as cat
from galley.plans import incremental as inc
from galley.plans.flattened import POS_TABLE_NAMES
from galley.sources import loading

# The published objects and the column that each is reconciled by.
CONTROL_COLUMNS = {cat.USER_VIEW: "SALARY_TL", cat.FLATTENED_VIEW: "PRICE", cat.ORDERS_TABLE: "PRICE",
                   cat.METRICS_TABLE: "DAILY_SALES"}


def full_run(spark: SparkSession, delivered: dict[str, str], weather: list[DataFrame], warehouse: str,
             as_of: dt.datetime | None = None) -> DataFrame:
    """Bring everything below ``warehouse`` up to the delivered files, and reconcile it.

    ``delivered`` names the folder of each raw table; ``weather`` holds the tables
    history_day, postal_codes and country, which are read in place. The first run
    starts from nothing. A run without new files changes no row and no stamp.
    """
    as_of = as_of or dt.datetime.now()
    layer = loading.RawLayer(warehouse)
    state = inc.RefreshState(spark, f"{warehouse.rstrip('/')}/refresh")
    loading.manifest_load(spark, layer, delivered)
    raw = {name: f"{schema}.{table}" for name, (schema, table) in loading.RAW_LAYOUT.items()}

    cat.publish_flattened_view(spark, {name: raw[name] for name in POS_TABLE_NAMES})
    users = str(sum(spark.table(raw[name]).count() for name in ("user_detail", "user_detail_2")))
    if state.progress.find("users", users, "published") is None:
        # The view carries the time of the load that it shows.
        cat.publish_user_view(spark, raw["user_detail"], raw["user_detail_2"], as_of)
        state.progress.record("users", users, "published")

    src = inc.Sources(*[spark.table(raw[name]) for name in POS_TABLE_NAMES], *weather)
    inc.refresh(spark, src, state, inc.yearly_batches(inc.delivery_years(src)), as_of)
    cat.publish_table(spark, cat.ORDERS_TABLE, state.orders_table)
    cat.publish_table(spark, cat.METRICS_TABLE, state.metrics_table)
    return reconciliation(spark)


def reconciliation(spark: SparkSession) -> DataFrame:
    """Rows and control total of each published object, read by its name. The last three totals agree."""
    found = None
    for name, column in CONTROL_COLUMNS.items():
        total = F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,4)")
        row = spark.table(name).agg(F.lit(name.lower()).alias("object_name"), F.count("*").alias("row_count"),
                                    total.alias("control_total"))
        found = row if found is None else found.unionByName(row)
    return found
