"""Operational reports on order deliveries: what is waiting and what each
delivery changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.operators.changes import ACTION, IS_UPDATE
from galley.plans.flattened import CURRENT_LINES_SQL, current_order_headers, current_order_lines
from galley.plans.order_lines import view_changes_sql


def lines_waiting_for_header(order_detail: DataFrame, order_header: DataFrame) -> DataFrame:
    """Current lines whose order has no header yet, per delivery year of the
    line: they join the view (and the metrics) once the header arrives."""
    headers = current_order_headers(order_header, [])
    waiting = current_order_lines(order_detail).join(headers, "order_id", "left_anti")
    return (waiting.groupBy("year")
                   .agg(F.count(F.lit(1)).alias("waiting_lines"),
                        F.countDistinct("order_id").alias("waiting_orders"),
                        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,4)")
                        .alias("waiting_sales")))


def delivery_change_summary(changes: DataFrame, years: list[int]) -> DataFrame:
    """Per delivery year, the view changes it brings when deliveries are
    applied in year order: inserted, updated and deleted lines and the
    (date, city, country) metric groups those changes touch."""
    action, upd = F.col(ACTION), F.col(IS_UPDATE)
    group = F.struct("ORDER_TS_DATE", "PRIMARY_CITY", "COUNTRY")
    found = changes.groupBy(F.col("_delivery").alias("year")).agg(
        F.count(F.when((action == "INSERT") & ~upd, 1)).alias("inserted_lines"),
        F.count(F.when((action == "INSERT") & upd, 1)).alias("updated_lines"),
        F.count(F.when((action == "DELETE") & ~upd, 1)).alias("deleted_lines"),
        F.count_distinct(group).alias("touched_groups"))
    # A delivery that changes nothing has a row, too.
    delivered = changes.sparkSession.createDataFrame([(y,) for y in years], "year int")
    return delivered.join(found, "year", "left").fillna(0)


LINES_WAITING_FOR_HEADER_SQL = f"""
WITH cl AS ({CURRENT_LINES_SQL})
SELECT year, count(*) AS waiting_lines, count(DISTINCT order_id) AS waiting_orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(38,4)) AS waiting_sales
FROM cl WHERE order_id NOT IN (SELECT order_id FROM order_header WHERE order_id IS NOT NULL)
GROUP BY year
"""


def delivery_change_summary_sql(years: list[int]) -> str:
    parts, prev = [], min(years) - 1
    for y in years:
        parts.append(f"""SELECT {y} AS year,
  count(*) FILTER (WHERE _change_action = 'INSERT' AND NOT _change_is_update) AS inserted_lines,
  count(*) FILTER (WHERE _change_action = 'INSERT' AND _change_is_update) AS updated_lines,
  count(*) FILTER (WHERE _change_action = 'DELETE' AND NOT _change_is_update) AS deleted_lines,
  count(DISTINCT (ORDER_TS_DATE, PRIMARY_CITY, COUNTRY)) AS touched_groups
FROM ({view_changes_sql(prev, y)}) c{y}
HAVING {y} IN (SELECT year FROM order_detail UNION SELECT year FROM order_header)""")
        prev = y
    return "\nUNION ALL\n".join(parts)
