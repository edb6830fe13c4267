"""Which menu items are bought together.

Counting, for every pair of items, the orders that contain both would
normally pair up the items of each order. Instead every order's item set is
packed into a bitmask over the item index (64 items per long), and each
(order, item a) incidence carries its order's mask: the count for (a, b) is
then a plain sum of bit b over the rows of item a. Rows stay one per
(order, item) however large an order is, the sums combine map-side, and the
item-by-item result is as small as the catalogue. Items are numbered from
the menu (a small dimension); the per-item sums are computed in blocks of
columns, so a larger catalogue only adds passes. The view is read once: the
per-order masks are cached while the counts are taken, and the small count
table is checkpointed for the reports built on it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.operators.graph import connected_components
from galley.session import CACHED_PLAN_CONF, scoped_conf

# Co-occurrence columns summed per pass over the incidences.
BLOCK_COLUMNS = 256
# Share of orders that must contain both items for them to be linked.
LINK_SHARE = 0.002


def item_index(menu: DataFrame) -> DataFrame:
    """menu_item_id -> dense index 0..n-1 (the menu is a small dimension)."""
    items = menu.select("menu_item_id").distinct()
    return items.withColumn("_idx", (F.row_number().over(Window.orderBy("menu_item_id")) - 1))


def order_items(view: DataFrame) -> DataFrame:
    """Distinct (ORDER_ID, MENU_ITEM_ID) pairs of the view."""
    return view.select("ORDER_ID", "MENU_ITEM_ID").distinct()


def order_masks(incidences: DataFrame, index: DataFrame, n_items: int) -> DataFrame:
    """One row per order: its item indexes and its item bitmask words."""
    words = max(1, math.ceil(n_items / 64))
    inc = incidences.join(index.withColumnRenamed("menu_item_id", "MENU_ITEM_ID"),
                          "MENU_ITEM_ID")
    bit = F.expr("shiftleft(CAST(1 AS BIGINT), CAST(_idx % 64 AS INT))")
    word_of = (F.col("_idx") / 64).cast("int")
    masks = [F.bit_or(F.when(word_of == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"_m{w}")
             for w in range(words)]
    return inc.groupBy("ORDER_ID").agg(F.collect_list("_idx").alias("_items"), *masks)


def pair_counts(per_order: DataFrame, index: DataFrame, n_items: int) -> DataFrame:
    """(item_a, item_b, orders_both) for every pair with orders_both > 0,
    including a = b (orders containing a)."""
    words = max(1, math.ceil(n_items / 64))
    rows = per_order.select(F.explode("_items").alias("_a"), *[f"_m{w}" for w in range(words)])
    parts = []
    for start in range(0, n_items, BLOCK_COLUMNS):
        block = range(start, min(n_items, start + BLOCK_COLUMNS))
        sums = [F.sum(F.shiftright(F.col(f"_m{b // 64}"), b % 64).bitwiseAND(F.lit(1)))
                .alias(f"_c{b}") for b in block]
        counts = rows.groupBy("_a").agg(*sums)
        stacked = ", ".join(f"{b}, _c{b}" for b in block)
        parts.append(counts.selectExpr("_a", f"stack({len(block)}, {stacked}) AS (_b, orders_both)"))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    ids_a = index.select(F.col("_idx").alias("_a"), F.col("menu_item_id").alias("item_a"))
    ids_b = index.select(F.col("_idx").alias("_b"), F.col("menu_item_id").alias("item_b"))
    return (pairs.where(F.col("orders_both") > 0)
                 .join(ids_a, "_a").join(ids_b, "_b")
                 .select("item_a", "item_b", F.col("orders_both").cast("long").alias("orders_both")))


def basket_counts(view: DataFrame, menu: DataFrame) -> tuple[DataFrame, int]:
    """Item co-occurrence counts and the number of orders, computed in one
    pass over the view. The per-order masks are cached while the counts are
    taken; the counts (at most items x items rows) are checkpointed, so the
    reports built on them never recompute the view."""
    with scoped_conf(view.sparkSession, CACHED_PLAN_CONF):
        index = item_index(menu).checkpoint()
        n_items = index.count()
        per_order = order_masks(order_items(view), index, n_items).persist()
        try:
            orders = per_order.count()
            co = pair_counts(per_order, index, n_items).checkpoint()
        finally:
            per_order.unpersist()
    return co, orders


def item_pair_affinity(view: DataFrame, menu: DataFrame) -> DataFrame:
    co, orders = basket_counts(view, menu)
    single = co.where(F.col("item_a") == F.col("item_b")).select(
        F.col("item_a").alias("_item"), F.col("orders_both").alias("_n"))
    pairs = co.where(F.col("item_a") < F.col("item_b"))
    na = single.withColumnRenamed("_item", "item_a").withColumnRenamed("_n", "_na")
    nb = single.withColumnRenamed("_item", "item_b").withColumnRenamed("_n", "_nb")
    both = F.col("orders_both").cast("double")
    n = F.lit(float(orders))
    return (pairs.join(na, "item_a").join(nb, "item_b")
                 .select("item_a", "item_b", "orders_both",
                         (both / n).alias("support"),
                         (both / F.col("_na")).alias("confidence_a_b"),
                         (both / F.col("_nb")).alias("confidence_b_a"),
                         (both * n / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift")))


def copurchase_components(view: DataFrame, menu: DataFrame, share: float = LINK_SHARE) -> DataFrame:
    co, orders = basket_counts(view, menu)
    threshold = math.ceil(share * orders)
    links = (co.where((F.col("item_a") < F.col("item_b")) & (F.col("orders_both") >= threshold))
               .select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")))
    items = co.where(F.col("item_a") == F.col("item_b")).select(F.col("item_a").alias("id"))
    labels = connected_components(items, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
                  .select(F.col("id").alias("menu_item_id"), F.col("label").alias("component_id"),
                          "component_size"))


def item_pair_affinity_sql(view_sql: str) -> str:
    """DuckDB twin, by brute force: a self-join of each order's items."""
    return f"""
WITH v AS ({view_sql}),
oi AS (SELECT DISTINCT ORDER_ID, MENU_ITEM_ID FROM v),
n AS (SELECT count(DISTINCT ORDER_ID) AS n FROM oi),
ni AS (SELECT MENU_ITEM_ID, count(*) AS c FROM oi GROUP BY 1),
p AS (SELECT a.MENU_ITEM_ID AS item_a, b.MENU_ITEM_ID AS item_b, count(*) AS orders_both
      FROM oi a JOIN oi b ON a.ORDER_ID = b.ORDER_ID AND a.MENU_ITEM_ID < b.MENU_ITEM_ID GROUP BY 1, 2)
SELECT p.item_a, p.item_b, p.orders_both,
       p.orders_both / CAST(n.n AS DOUBLE) AS support,
       p.orders_both / CAST(na.c AS DOUBLE) AS confidence_a_b,
       p.orders_both / CAST(nb.c AS DOUBLE) AS confidence_b_a,
       p.orders_both * CAST(n.n AS DOUBLE) / (CAST(na.c AS DOUBLE) * nb.c) AS lift
FROM p, n, ni na, ni nb WHERE na.MENU_ITEM_ID = p.item_a AND nb.MENU_ITEM_ID = p.item_b
"""
