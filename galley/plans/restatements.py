"""How later deliveries change daily city sales that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.plans.flattened import VIEW_HEADER_COLUMNS, flatten
from galley.plans.metrics import SALES_TYPE

GROUP = ["date", "city_name", "country_desc"]
# A year after all deliveries.
OPEN = 9999


def view_spans(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame, franchise: DataFrame,
               locations: DataFrame, menu: DataFrame) -> DataFrame:
    """Each version of an order line that the flattened view ever shows, with the
    delivery years from which (``since``) and until which (``until``) it does.

    A version holds until the line's next one, and shows once its header has come.
    One pass over the lines gives all years."""
    version = F.struct("year", "order_id", "menu_item_id", "price")
    history = order_detail.groupBy("order_detail_id").agg(F.array_sort(F.collect_set(version)).alias("versions"))
    next_year = lambda i: F.coalesce(F.get("versions", i + 1)["year"], F.lit(OPEN))
    lines = history.select("order_detail_id", F.inline(F.transform("versions", lambda v, i: F.struct(
        v["order_id"].alias("order_id"), v["menu_item_id"].alias("menu_item_id"), v["price"].alias("price"),
        v["year"].alias("_from"), next_year(i).alias("_until")))))
    unused = {name: F.lit(None) for name in ("line_number", "quantity", "unit_price")}
    headers = order_header.groupBy("order_id", *VIEW_HEADER_COLUMNS).agg(F.min("year").alias("_header"))
    view = flatten(lines.withColumns(unused), headers, truck, franchise, locations, menu, ["_from", "_until", "_header"])
    return view.select(
        "ORDER_DETAIL_ID", F.col("ORDER_TS_DATE").alias("date"), F.col("PRIMARY_CITY").alias("city_name"),
        F.col("COUNTRY").alias("country_desc"), F.coalesce("PRICE", F.lit(0)).cast(SALES_TYPE).alias("price"),
        F.greatest("_from", "_header").alias("since"), F.col("_until").alias("until")).where("since < until")


def sales_restatements(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame, franchise: DataFrame,
                       locations: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per delivery year and (date, city, country) that had sales rows
    before and whose sales it changes: the sales before and after, and how much of
    the difference is from lines added, removed and corrected."""
    spans = view_spans(order_detail, order_header, truck, franchise, locations, menu)
    start = F.struct(F.col("since").alias("year"), F.col("price").alias("new"), F.lit(None).cast(SALES_TYPE).alias("old"))
    end = F.struct(F.col("until").alias("year"), F.lit(None).cast(SALES_TYPE).alias("new"), F.col("price").alias("old"))
    turns = (spans.select("ORDER_DETAIL_ID", *GROUP, F.inline(F.array(start, end))).where(F.col("year") < OPEN)
                  .groupBy("ORDER_DETAIL_ID", *GROUP, "year").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    new, old = F.col("new"), F.col("old")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(SALES_TYPE)
    yearly = turns.groupBy(*GROUP, "year").agg(
        total(F.when(old.isNull(), new)).alias("added"), total(F.when(new.isNull(), old)).alias("removed"),
        total(new - old).alias("corrected"), (F.count(new) - F.count(old)).alias("more_lines"))
    until_now = Window.partitionBy(*GROUP).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("added") - F.col("removed") + F.col("corrected")
    before = yearly.withColumns({"change": change.cast(SALES_TYPE), "lines_before": F.sum("more_lines").over(until_now)})
    before = before.withColumn("sales_before", F.coalesce(F.sum("change").over(until_now), F.lit(0)).cast(SALES_TYPE))
    return before.where("lines_before > 0 and change != 0").select(
        F.col("year").alias("delivery_year"), *GROUP, "sales_before",
        (F.col("sales_before") + F.col("change")).cast(SALES_TYPE).alias("sales_after"), "added", "removed", "corrected")
