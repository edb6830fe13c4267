"""Approximate and heavy-hitter summaries.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna based ``percentile_approx``; both keep a fixed-size sketch
per group that is merged map-side, so no group's rows ever meet in one task.
Heavy hitters are counted exactly: counting per item combines map-side to
one row per item and partition, which is cheaper than any sketch here and
trivially within every error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.plans.flattened import current_order_headers

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10000
# Share of lines an item must reach to be reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.05


def approx_distinct_customers(order_header: DataFrame, truck: DataFrame,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    orders = (current_order_headers(order_header, ["truck_id", "customer_id", "order_ts"])
              .where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
              .select("truck_id", "customer_id", "order_ts")
              .join(truck.select("truck_id", "country"), "truck_id"))
    return (orders.groupBy("country", F.trunc(F.to_date("order_ts"), "month").alias("month"))
                  .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                       .alias("customers_est")))


def approx_order_total_quantiles(order_header: DataFrame, truck: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    orders = (current_order_headers(order_header, ["truck_id", "order_total"])
              .join(truck.select("truck_id", "country"), "truck_id"))
    q = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    stats = orders.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return stats.select("country", "orders", F.col("_q")[0].alias("p50"),
                        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_items(current_lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Items on at least ``share`` of the lines. The line total is a scalar
    subquery, evaluated once and inlined into the filter."""
    per_item = current_lines.groupBy("menu_item_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_item.agg(F.sum("_n")).scalar()
    return (per_item.where(F.col("_n") >= F.lit(share) * total)
                    .select("menu_item_id", F.col("_n").cast("double").alias("lines_est"),
                            (F.col("_n") / total).cast("double").alias("share_est")))


APPROX_TOP_ITEMS_EXACT_SQL = """
WITH cl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_detail_id ORDER BY year DESC) AS rn
                           FROM order_detail) t WHERE rn = 1),
c AS (SELECT menu_item_id, count(*) AS n FROM cl GROUP BY 1)
SELECT menu_item_id, CAST(n AS DOUBLE) AS lines_est, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) AS share_est
FROM c WHERE n >= 0.05 * (SELECT sum(n) FROM c)
"""
