"""Monthly statements of franchisees under the ownership and costs of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.operators.versions import dated_versions, valid_on
from galley.plans.flattened import CURRENT_LINES_SQL, current_order_headers, current_order_lines


def item_costs(menu: DataFrame, menu_changes: DataFrame) -> DataFrame:
    """``menu_item_id``, its ``cost``, and the days on which that holds.

    Menu rows may share an item; the smallest ``menu_id`` of the day counts. An
    item's days are cut wherever one of its rows begins or ends, so that each day
    lies in one span.
    """
    rows = dated_versions(menu, menu_changes, "menu_id").select(
        "menu_id", "menu_item_id", F.col("cost_of_goods_usd").alias("cost"), "valid_from", "valid_to")
    # A day before all others stands for "always".
    rows = rows.withColumn("valid_from", F.coalesce("valid_from", F.lit("0001-01-01").cast("date")))
    cuts = (rows.select("menu_item_id", F.explode(F.array("valid_from", "valid_to")).alias("start"))
                .where(F.col("start").isNotNull()).groupBy("menu_item_id")
                .agg(F.array_sort(F.collect_set("start")).alias("starts"))
                .select("menu_item_id", "starts", F.posexplode("starts").alias("i", "start"))
                .select("menu_item_id", "start", F.get("starts", F.col("i") + 1).alias("end")))
    return (cuts.join(rows, "menu_item_id").where(valid_on("start"))
                .groupBy("menu_item_id", F.col("start").alias("valid_from"), F.col("end").alias("valid_to"))
                .agg(F.min_by("cost", "menu_id").alias("cost")))


def franchise_statement(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame, truck_changes: DataFrame,
                        menu: DataFrame, menu_changes: DataFrame) -> DataFrame:
    """Orders, sales, cost of goods and margin per franchisee and month.

    A line counts for the franchisee who owned its truck on the order's day, at
    that day's cost of its item. Lines without a price, a dated header, a truck or
    a menu row on that day are left out. Lines are summed per order before orders
    are counted, on the partitioning of the join with the headers. The few owners and
    costs go to every task: dealt by item, all lines would meet in a task for each.
    """
    lines = (current_order_lines(order_detail).where(F.col("price").isNotNull())
             .select("order_id", "menu_item_id", "quantity", "price"))
    owners = dated_versions(truck, truck_changes, "truck_id").select("truck_id", "franchise_id", "valid_from", "valid_to")
    headers = (current_order_headers(order_header, ["truck_id", "order_ts"])
               .select("order_id", "truck_id", F.to_date("order_ts").alias("day")).where(F.col("day").isNotNull())
               .join(F.broadcast(owners), "truck_id").where(valid_on("day")).select("order_id", "franchise_id", "day"))
    booked = (lines.join(headers, "order_id")
                   .join(F.broadcast(item_costs(menu, menu_changes)), "menu_item_id").where(valid_on("day")))
    orders = (booked.groupBy("order_id", "franchise_id", F.trunc("day", "month").alias("month"))
                    .agg(F.sum("price").alias("sales"), F.sum(F.col("quantity") * F.col("cost")).alias("cost")))
    return (orders.groupBy("franchise_id", "month")
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("sales").cast("decimal(38,4)").alias("sales"),
                       F.sum("cost").cast("decimal(38,4)").alias("cost"))
                  .withColumn("margin", (F.col("sales") - F.col("cost")).cast("decimal(38,4)")))


FRANCHISE_STATEMENT_SQL = f"""
WITH cl AS ({CURRENT_LINES_SQL}),
     o AS (SELECT DISTINCT order_id, truck_id, CAST(order_ts AS DATE) AS day
           FROM order_header WHERE order_ts IS NOT NULL),
     truck_days AS (SELECT DISTINCT truck_id, day FROM o WHERE truck_id IS NOT NULL),
     truck_rows AS (SELECT truck_id, franchise_id, DATE '0001-01-01' AS since, false AS removed FROM truck
                    UNION SELECT truck_id, franchise_id, changed_on, removed FROM truck_changes),
     owner AS (SELECT d.truck_id, d.day, arg_max({{'f': franchise_id, 'removed': removed}}, since) AS r
               FROM truck_days d JOIN truck_rows v ON d.truck_id = v.truck_id AND v.since <= d.day GROUP BY 1, 2),
     days AS (SELECT DISTINCT day FROM o),
     menu_rows AS (SELECT menu_id, menu_item_id, cost_of_goods_usd, DATE '0001-01-01' AS since, false AS removed
                   FROM menu
                   UNION SELECT menu_id, menu_item_id, cost_of_goods_usd, changed_on, removed FROM menu_changes),
     menu_day AS (SELECT v.menu_id, d.day,
                         arg_max({{'item': menu_item_id, 'cost': cost_of_goods_usd, 'removed': removed}}, since) AS r
                  FROM days d JOIN menu_rows v ON v.since <= d.day GROUP BY 1, 2),
     item_day AS (SELECT r.item AS item, day, arg_min(r.cost, menu_id) AS cost
                  FROM menu_day WHERE NOT r.removed GROUP BY 1, 2)
SELECT w.r.f AS franchise_id, CAST(date_trunc('month', o.day) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders, sum(cl.price) AS sales, sum(cl.quantity * i.cost) AS cost,
       sum(cl.price) - sum(cl.quantity * i.cost) AS margin
FROM cl JOIN o ON cl.order_id = o.order_id
JOIN owner w ON w.truck_id = o.truck_id AND w.day = o.day AND NOT w.r.removed
JOIN item_day i ON i.item = cl.menu_item_id AND i.day = o.day
WHERE cl.price IS NOT NULL
GROUP BY 1, 2
"""
