"""Reports over order headers (one row per order_id) and order-table audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.plans.flattened import CURRENT_HEADERS_SQL, CURRENT_LINES_SQL, current_order_headers

TOTAL_TYPE = "decimal(38,4)"


def location_monthly_orders(order_header: DataFrame, locations: DataFrame) -> DataFrame:
    headers = (current_order_headers(order_header, ["location_id", "order_ts", "order_total"])
               .where(F.col("order_ts").isNotNull()))
    per_month = (headers.groupBy("location_id", F.trunc(F.to_date("order_ts"), "month").alias("month"))
                        .agg(F.count(F.lit(1)).alias("orders"),
                             F.sum("order_total").cast(TOTAL_TYPE).alias("total")))
    return (per_month.join(locations.select("location_id", "location_name", "city"), "location_id")
                     .select("location_id", "month", "location_name", "city", "orders", "total"))


def discount_usage(order_header: DataFrame) -> DataFrame:
    return (current_order_headers(order_header, ["discount_id", "order_ts",
                                                 "order_discount_amount", "order_total"])
            .where(F.col("discount_id").isNotNull())
            .groupBy("discount_id", F.year("order_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_discount_amount").cast(TOTAL_TYPE).alias("discount_total"),
                 F.sum("order_total").cast(TOTAL_TYPE).alias("order_total")))


def customer_order_frequency(order_header: DataFrame) -> DataFrame:
    return (current_order_headers(order_header, ["customer_id", "order_total", "truck_id",
                                                 "order_ts"])
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").cast(TOTAL_TYPE).alias("spend"),
                 F.countDistinct("truck_id").alias("trucks"),
                 F.min("order_ts").alias("first_order_ts"),
                 F.max("order_ts").alias("last_order_ts")))


def sales_by_channel_hour(order_header: DataFrame) -> DataFrame:
    return (current_order_headers(order_header, ["order_channel", "order_ts", "order_total"])
            .where(F.col("order_ts").isNotNull())
            .groupBy("order_channel", F.hour("order_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").cast(TOTAL_TYPE).alias("total")))


def currency_mismatch_report(order_header: DataFrame, truck: DataFrame,
                             country: DataFrame) -> DataFrame:
    """Orders whose currency code is missing, unknown for the truck's country,
    or different once trimmed and upper-cased."""
    currency = (country.groupBy(F.col("iso_country").alias("iso_country_code"))
                       .agg(F.min("iso_currency").alias("expected_currency")))
    orders = (current_order_headers(order_header, ["truck_id", "order_currency"])
              .join(truck.select("truck_id", "iso_country_code"), "truck_id")
              .join(currency, "iso_country_code", "left"))
    reason = (F.when(F.col("order_currency").isNull(), "missing")
               .when(F.col("expected_currency").isNull(), "unknown_country")
               .when(F.upper(F.trim("order_currency")) != F.col("expected_currency"), "different"))
    return (orders.select("order_id", "truck_id", "order_currency", "expected_currency",
                          reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def late_arrivals_report(order_header: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Per table and delivery year: rows, rows delivered after their order's
    calendar year and, for lines, rows delivered before their header."""
    hdr = (order_header.groupBy("year")
                       .agg(F.count(F.lit(1)).alias("row_count"),
                            F.count(F.when(F.col("year") > F.year("order_ts"), 1)).alias("late_rows"))
                       .select(F.lit("order_header").alias("table_name"), "year", "row_count",
                               "late_rows", F.lit(0).cast("long").alias("early_lines")))
    heads = (current_order_headers(order_header, ["order_ts", "year"])
             .select("order_id", F.year("order_ts").alias("_order_year"),
                     F.col("year").alias("_header_year")))
    lines = order_detail.select("order_id", "year").join(heads, "order_id", "left")
    det = (lines.groupBy("year")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count(F.when(F.col("year") > F.col("_order_year"), 1)).alias("late_rows"),
                     F.count(F.when(F.col("year") < F.col("_header_year"), 1)).alias("early_lines"))
                .select(F.lit("order_detail").alias("table_name"), "year", "row_count",
                        "late_rows", "early_lines"))
    return hdr.unionByName(det)


def order_total_reconciliation(order_header: DataFrame, current_lines: DataFrame) -> DataFrame:
    per_order = (current_lines.groupBy("order_id")
                              .agg(F.sum("price").alias("_total"),
                                   F.count(F.lit(1)).alias("line_count"),
                                   F.count(F.when(F.col("price").isNull(), 1)).alias("null_price_lines")))
    joined = (current_order_headers(order_header, ["order_amount"])
              .join(per_order, "order_id", "left"))
    line_total = F.coalesce(F.col("_total"), F.lit(0)).cast(TOTAL_TYPE)
    return joined.select(
        "order_id", "order_amount", line_total.alias("line_total"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("null_price_lines", F.lit(0)).alias("null_price_lines"),
        (F.col("order_amount") == line_total).alias("matches"))


_H = f"WITH h AS ({CURRENT_HEADERS_SQL})"

LOCATION_MONTHLY_ORDERS_SQL = f"""{_H}
SELECT h.location_id, CAST(date_trunc('month', h.order_ts) AS DATE) AS month, l.location_name, l.city,
       count(*) AS orders, CAST(sum(h.order_total) AS DECIMAL(38,4)) AS total
FROM h JOIN locations l ON h.location_id = l.location_id
WHERE h.order_ts IS NOT NULL GROUP BY 1, 2, 3, 4
"""

DISCOUNT_USAGE_SQL = f"""{_H}
SELECT discount_id, CAST(year(order_ts) AS INTEGER) AS year, count(*) AS orders,
       CAST(sum(order_discount_amount) AS DECIMAL(38,4)) AS discount_total,
       CAST(sum(order_total) AS DECIMAL(38,4)) AS order_total
FROM h WHERE discount_id IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_ORDER_FREQUENCY_SQL = f"""{_H}
SELECT customer_id, count(*) AS orders, CAST(sum(order_total) AS DECIMAL(38,4)) AS spend,
       count(DISTINCT truck_id) AS trucks, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM h WHERE customer_id IS NOT NULL GROUP BY 1
"""

SALES_BY_CHANNEL_HOUR_SQL = f"""{_H}
SELECT order_channel, CAST(hour(order_ts) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(38,4)) AS total
FROM h WHERE order_ts IS NOT NULL GROUP BY 1, 2
"""

CURRENCY_MISMATCH_REPORT_SQL = f"""{_H},
cur AS (SELECT iso_country, min(iso_currency) AS expected_currency FROM country GROUP BY 1),
o AS (SELECT h.order_id, h.truck_id, h.order_currency, cur.expected_currency,
        CASE WHEN h.order_currency IS NULL THEN 'missing'
             WHEN cur.expected_currency IS NULL THEN 'unknown_country'
             WHEN upper(trim(h.order_currency)) <> cur.expected_currency THEN 'different' END AS reason
      FROM h JOIN truck t ON h.truck_id = t.truck_id
      LEFT JOIN cur ON t.iso_country_code = cur.iso_country)
SELECT * FROM o WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_REPORT_SQL = f"""{_H}
SELECT 'order_header' AS table_name, year, count(*) AS row_count,
       count(*) FILTER (WHERE year > year(order_ts)) AS late_rows, CAST(0 AS BIGINT) AS early_lines
FROM order_header GROUP BY year
UNION ALL
SELECT 'order_detail', d.year, count(*),
       count(*) FILTER (WHERE d.year > year(h.order_ts)),
       count(*) FILTER (WHERE d.year < h.year)
FROM order_detail d LEFT JOIN h ON d.order_id = h.order_id GROUP BY d.year
"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""{_H},
cl AS ({CURRENT_LINES_SQL}),
p AS (SELECT order_id, sum(price) AS total, count(*) AS line_count,
             count(*) FILTER (WHERE price IS NULL) AS null_price_lines FROM cl GROUP BY 1)
SELECT h.order_id, h.order_amount, CAST(coalesce(p.total, 0) AS DECIMAL(38,4)) AS line_total,
       coalesce(p.line_count, 0) AS line_count, coalesce(p.null_price_lines, 0) AS null_price_lines,
       h.order_amount = CAST(coalesce(p.total, 0) AS DECIMAL(38,4)) AS matches
FROM h LEFT JOIN p ON h.order_id = p.order_id
"""
