"""What was sold of each ingredient, for purchasing and recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.plans.flattened import FLATTENED_VIEW_SQL

HEALTH_DATA = "struct<menu_item_health_metrics: array<struct<ingredients: array<string>>>>"


def item_ingredients(menu: DataFrame) -> DataFrame:
    """``MENU_ITEM_ID`` and ``ingredient``, each once per item; null for an item
    whose health data is missing, unreadable or names none."""
    entries = F.from_json("menu_item_health_metrics_obj", HEALTH_DATA)["menu_item_health_metrics"]
    named = F.array_distinct(F.array_compact(F.flatten(F.array_compact(entries["ingredients"]))))
    return menu.select(F.col("menu_item_id").alias("MENU_ITEM_ID"), F.explode_outer(named).alias("ingredient"))


def ingredient_demand(view: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, orders and menu items per ingredient, month and truck country.

    Orders of the same items are counted together first, so that an item's many
    ingredients multiply few rows."""
    place = [F.trunc("ORDER_TS_DATE", "month").alias("month"), F.col("COUNTRY").alias("country_desc")]
    orders = (view.groupBy(*place, "ORDER_ID", "MENU_ITEM_ID").agg(F.sum("QUANTITY").alias("units"))
                  .groupBy("month", "country_desc", "ORDER_ID")
                  .agg(F.array_sort(F.collect_list(F.struct("MENU_ITEM_ID", "units"))).alias("sold")))
    baskets = (orders.select("month", "country_desc", F.col("sold.MENU_ITEM_ID").alias("basket"), F.inline("sold"))
                     .groupBy("month", "country_desc", "basket", "MENU_ITEM_ID")
                     .agg(F.sum("units").alias("units"), F.count("*").alias("orders")))
    by_basket = (baskets.join(F.broadcast(item_ingredients(menu)), "MENU_ITEM_ID")
                        .groupBy("ingredient", "month", "country_desc", "basket")
                        .agg(F.sum("units").alias("units"), F.max("orders").alias("orders"),
                             F.collect_set("MENU_ITEM_ID").alias("items")))
    return (by_basket.groupBy("ingredient", "month", "country_desc")
                     .agg(F.sum("units").alias("units"), F.sum("orders").alias("orders"),
                          F.size(F.array_distinct(F.flatten(F.collect_set("items")))).cast("long").alias("menu_items")))


INGREDIENT_DEMAND_SQL = f"""
WITH lists AS (
  SELECT menu_item_id, unnest(json_extract(menu_item_health_metrics_obj, '$.menu_item_health_metrics[*].ingredients')) AS list
  FROM menu WHERE json_valid(menu_item_health_metrics_obj)),
named AS (SELECT DISTINCT menu_item_id, unnest(CAST(list AS VARCHAR[])) AS ingredient FROM lists),
known AS (SELECT m.menu_item_id, n.ingredient
          FROM menu m LEFT JOIN (SELECT * FROM named WHERE ingredient IS NOT NULL) n USING (menu_item_id))
SELECT k.ingredient, CAST(date_trunc('month', v.ORDER_TS_DATE) AS DATE) AS month, v.COUNTRY AS country_desc,
       CAST(sum(v.QUANTITY) AS BIGINT) AS units, count(DISTINCT v.ORDER_ID) AS orders,
       count(DISTINCT v.MENU_ITEM_ID) AS menu_items
FROM ({FLATTENED_VIEW_SQL}) v JOIN known k ON v.MENU_ITEM_ID = k.menu_item_id
GROUP BY ALL
"""
