"""How loyalty customers come back after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention_cohorts(order_header: DataFrame) -> DataFrame:
    """Customers per month of their first order and month in which they ordered again.

    Repeated headers and several orders in a month count once: orders are reduced
    to one row per customer and month before anything else. ``retention`` is the
    share of the cohort. Orders without a customer or a time are left out.
    """
    months = (order_header.where("customer_id is not null and order_ts is not null")
              .select("customer_id", F.trunc("order_ts", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (months.withColumn("cohort_month", first)
                     .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
                     .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers")))
    # Everyone orders in the month of the first order, so the largest count is the cohort's size.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers",
                          (F.col("customers") / size).alias("retention"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
           FROM order_header WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
     f AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY 1),
     n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, o.month) AS INTEGER) AS months_since,
       n.cohort_size, count(DISTINCT o.customer_id) AS customers,
       count(DISTINCT o.customer_id) / CAST(n.cohort_size AS DOUBLE) AS retention
FROM o JOIN f USING (customer_id) JOIN n USING (cohort_month)
GROUP BY 1, 2, 3
"""
