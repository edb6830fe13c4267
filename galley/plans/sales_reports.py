"""Sales reports over the flattened order-line view.

All of them aggregate view rows with Spark's two-phase (partial, then final)
aggregation, so a hot truck, city or item is combined map-side before any
shuffle. Where a report needs distinct orders and another distinct value, it
first aggregates to one row per order (order_id determines the truck), which
avoids Spark's row-multiplying plan for several distinct aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.plans.flattened import FLATTENED_VIEW_SQL
from galley.plans.metrics import DAILY_CITY_SALES_SQL, SALES_TYPE


def _sales(col: str = "PRICE"):
    """Sum of non-null prices, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(SALES_TYPE)


def basket_size_distribution(view: DataFrame) -> DataFrame:
    per_order = (view.groupBy("ORDER_ID")
                     .agg(F.count(F.lit(1)).cast("int").alias("size"),
                          F.sum("QUANTITY").alias("units"),
                          F.sum("PRICE").alias("sales")))
    return (per_order.groupBy("size")
                     .agg(F.count(F.lit(1)).alias("orders"),
                          F.sum("units").cast("long").alias("units"),
                          _sales("sales").alias("sales")))


def franchisee_truck_roster(view: DataFrame, truck: DataFrame, franchise: DataFrame) -> DataFrame:
    fleet = (truck.where(F.col("franchise_id").isNotNull())
                  .groupBy("franchise_id")
                  .agg(F.count(F.lit(1)).alias("trucks"),
                       F.countDistinct("primary_city").alias("cities")))
    sales = (view.groupBy(F.col("FRANCHISE_ID").alias("franchise_id"))
                 .agg(F.min("ORDER_TS").alias("first_sale_ts"),
                      F.max("ORDER_TS").alias("last_sale_ts")))
    return (franchise.select("franchise_id", "first_name", "last_name")
                     .join(fleet, "franchise_id")
                     .join(sales, "franchise_id", "left")
                     .select("franchise_id", "first_name", "last_name", "trucks", "cities",
                             "first_sale_ts", "last_sale_ts"))


def sales_per_capita(view: DataFrame, country: DataFrame) -> DataFrame:
    yearly = (view.where(F.col("ORDER_TS_DATE").isNotNull())
                  .groupBy(F.col("PRIMARY_CITY").alias("city_name"),
                           F.col("COUNTRY").alias("country_desc"),
                           F.year("ORDER_TS_DATE").alias("year"))
                  .agg(_sales().alias("sales")))
    cities = country.select(F.col("city").alias("city_name"),
                            F.col("country").alias("country_desc"), "city_population")
    return (yearly.join(cities, ["city_name", "country_desc"])
                  .withColumn("sales_per_capita",
                              F.col("sales").cast("double") / F.col("city_population").cast("double"))
                  .select("city_name", "country_desc", "year", "sales", "city_population",
                          "sales_per_capita"))


def truck_active_days(view: DataFrame) -> DataFrame:
    per_order = (view.where(F.col("ORDER_TS").isNotNull())
                     .groupBy(F.col("TRUCK_ID").alias("truck_id"),
                              F.year("ORDER_TS").alias("year"), "ORDER_ID", "ORDER_TS_DATE")
                     .agg(F.min("ORDER_TS").alias("first_ts"), F.max("ORDER_TS").alias("last_ts")))
    return (per_order.groupBy("truck_id", "year")
                     .agg(F.countDistinct("ORDER_TS_DATE").alias("active_days"),
                          F.min("first_ts").alias("first_order_ts"),
                          F.max("last_ts").alias("last_order_ts"),
                          F.count(F.lit(1)).alias("orders")))


def monthly_brand_sales(view: DataFrame) -> DataFrame:
    return (view.groupBy(F.trunc("ORDER_TS_DATE", "month").alias("month"),
                         F.col("TRUCK_BRAND_NAME").alias("truck_brand_name"))
                .agg(_sales().alias("sales"),
                     F.count(F.lit(1)).alias("lines"),
                     F.countDistinct("ORDER_ID").alias("orders")))


def franchise_revenue(view: DataFrame) -> DataFrame:
    keys = [F.col("FRANCHISE_ID").alias("franchise_id"),
            F.year("ORDER_TS_DATE").alias("year"),
            F.col("FRANCHISEE_FIRST_NAME").alias("franchisee_first_name"),
            F.col("FRANCHISEE_LAST_NAME").alias("franchisee_last_name")]
    per_order = view.groupBy(*keys, "ORDER_ID", "TRUCK_ID").agg(F.sum("PRICE").alias("sales"))
    return (per_order.groupBy("franchise_id", "year", "franchisee_first_name",
                              "franchisee_last_name")
                     .agg(_sales("sales").alias("sales"),
                          F.count(F.lit(1)).alias("orders"),
                          F.countDistinct("TRUCK_ID").alias("trucks")))


def menu_item_margin(view: DataFrame, menu: DataFrame) -> DataFrame:
    sold = (view.where(F.col("PRICE").isNotNull())
                .groupBy(F.col("MENU_ITEM_ID").alias("menu_item_id"),
                         F.col("MENU_ITEM_NAME").alias("menu_item_name"),
                         F.col("TRUCK_BRAND_NAME").alias("truck_brand_name"))
                .agg(F.sum("QUANTITY").cast("long").alias("units"),
                     F.sum("PRICE").cast(SALES_TYPE).alias("revenue")))
    cogs = menu.select("menu_item_id", "cost_of_goods_usd")
    cost = (F.col("units").cast("decimal(20,0)") * F.col("cost_of_goods_usd")).cast(SALES_TYPE)
    return (sold.join(cogs, "menu_item_id")
                .withColumn("cost", cost)
                .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(SALES_TYPE))
                .select("menu_item_id", "menu_item_name", "truck_brand_name", "units", "revenue",
                        "cost", "margin"))


def top_items_per_city(view: DataFrame, n: int = 5) -> DataFrame:
    revenue = (view.groupBy(F.col("PRIMARY_CITY").alias("city_name"),
                            F.col("COUNTRY").alias("country_desc"),
                            F.col("MENU_ITEM_ID").alias("menu_item_id"),
                            F.col("MENU_ITEM_NAME").alias("menu_item_name"))
                   .agg(_sales().alias("revenue")))
    w = Window.partitionBy("city_name", "country_desc").orderBy(F.col("revenue").desc(),
                                                                F.col("menu_item_id").asc())
    return (revenue.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= n)
                   .select("city_name", "country_desc", "rank", "menu_item_id", "menu_item_name",
                           "revenue"))


def truck_daily_sales(view: DataFrame) -> DataFrame:
    return (view.groupBy(F.col("TRUCK_ID").alias("truck_id"), F.col("ORDER_TS_DATE").alias("date"))
                .agg(_sales().alias("sales"),
                     F.countDistinct("ORDER_ID").alias("orders"),
                     F.count(F.lit(1)).alias("lines")))


def city_sales_rollup(view: DataFrame) -> DataFrame:
    """City, country and year totals in one result. The view is first reduced
    to city totals, and only those small rows are expanded by the rollup."""
    city = (view.groupBy(F.year("ORDER_TS_DATE").alias("year"),
                         F.col("COUNTRY").alias("country_desc"),
                         F.col("PRIMARY_CITY").alias("city_name"))
                .agg(_sales().alias("sales")))
    rolled = (city.rollup("year", "country_desc", "city_name")
                  .agg(F.sum("sales").cast(SALES_TYPE).alias("sales"),
                       F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country")
              .when(F.col("_gid") == 3, "year"))
    return (rolled.where(F.col("_gid") != 7)
                  .select("year", level.alias("level"), "country_desc", "city_name", "sales"))


def rolling_7day_city_sales(daily_sales: DataFrame) -> DataFrame:
    day = F.unix_date("DATE")
    w = Window.partitionBy("CITY_NAME", "COUNTRY_DESC").orderBy(day).rangeBetween(-6, 0)
    return (daily_sales.where(F.col("DATE").isNotNull())
                       .select(F.col("DATE").alias("date"), F.col("CITY_NAME").alias("city_name"),
                               F.col("COUNTRY_DESC").alias("country_desc"),
                               F.col("DAILY_SALES").alias("daily_sales"),
                               F.sum("DAILY_SALES").over(w).cast(SALES_TYPE).alias("rolling_sales"),
                               F.count(F.lit(1)).over(w).cast("int").alias("days")))


def city_rank_per_day(daily_sales: DataFrame) -> DataFrame:
    by_day = Window.partitionBy("DATE")
    ranked = Window.partitionBy("DATE").orderBy(F.col("DAILY_SALES").desc())
    return (daily_sales.where(F.col("DATE").isNotNull())
                       .select(F.col("DATE").alias("date"), F.col("CITY_NAME").alias("city_name"),
                               F.col("COUNTRY_DESC").alias("country_desc"),
                               F.col("DAILY_SALES").alias("daily_sales"),
                               F.rank().over(ranked).cast("int").alias("rank"),
                               F.count(F.lit(1)).over(by_day).cast("int").alias("cities")))


def year_over_year_city_sales(view: DataFrame) -> DataFrame:
    yearly = (view.where(F.col("ORDER_TS_DATE").isNotNull())
                  .groupBy(F.col("PRIMARY_CITY").alias("city_name"),
                           F.col("COUNTRY").alias("country_desc"),
                           F.year("ORDER_TS_DATE").alias("year"))
                  .agg(_sales().alias("sales")))
    prior = yearly.select(F.col("city_name").alias("_city"), F.col("country_desc").alias("_country"),
                          (F.col("year") + 1).alias("_year"), F.col("sales").alias("prior_sales"))
    cond = (F.col("city_name").eqNullSafe(F.col("_city"))
            & F.col("country_desc").eqNullSafe(F.col("_country"))
            & (F.col("year") == F.col("_year")))
    growth = F.when(F.col("prior_sales").isNull() | (F.col("prior_sales") == 0), F.lit(None)) \
              .otherwise(F.col("sales").cast("double") / F.col("prior_sales").cast("double") - 1.0)
    return (yearly.join(prior, cond, "left")
                  .select("city_name", "country_desc", "year", "sales", "prior_sales",
                          growth.cast("double").alias("growth")))


_V = f"WITH v AS ({FLATTENED_VIEW_SQL})"
_S = f"WITH s AS ({DAILY_CITY_SALES_SQL})"

BASKET_SIZE_DISTRIBUTION_SQL = f"""{_V},
o AS (SELECT ORDER_ID, count(*) AS size, sum(QUANTITY) AS units, sum(PRICE) AS sales FROM v GROUP BY 1)
SELECT CAST(size AS INTEGER) AS size, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS sales FROM o GROUP BY size
"""

FRANCHISEE_TRUCK_ROSTER_SQL = f"""{_V},
fl AS (SELECT franchise_id, count(*) AS trucks, count(DISTINCT primary_city) AS cities
       FROM truck WHERE franchise_id IS NOT NULL GROUP BY 1),
s AS (SELECT FRANCHISE_ID AS franchise_id, min(ORDER_TS) AS first_sale_ts, max(ORDER_TS) AS last_sale_ts
      FROM v GROUP BY 1)
SELECT f.franchise_id, f.first_name, f.last_name, fl.trucks, fl.cities, s.first_sale_ts, s.last_sale_ts
FROM franchise f JOIN fl ON f.franchise_id = fl.franchise_id
LEFT JOIN s ON f.franchise_id = s.franchise_id
"""

SALES_PER_CAPITA_SQL = f"""{_V},
y AS (SELECT PRIMARY_CITY AS city_name, COUNTRY AS country_desc, CAST(year(ORDER_TS_DATE) AS INTEGER) AS year,
             CAST(coalesce(sum(PRICE), 0) AS DECIMAL(38,4)) AS sales
      FROM v WHERE ORDER_TS_DATE IS NOT NULL GROUP BY 1, 2, 3)
SELECT y.city_name, y.country_desc, y.year, y.sales, c.city_population,
       CAST(y.sales AS DOUBLE) / CAST(c.city_population AS DOUBLE) AS sales_per_capita
FROM y JOIN country c ON c.city = y.city_name AND c.country = y.country_desc
"""

TRUCK_ACTIVE_DAYS_SQL = f"""{_V}
SELECT TRUCK_ID AS truck_id, CAST(year(ORDER_TS) AS INTEGER) AS year,
       count(DISTINCT ORDER_TS_DATE) AS active_days, min(ORDER_TS) AS first_order_ts,
       max(ORDER_TS) AS last_order_ts, count(DISTINCT ORDER_ID) AS orders
FROM v WHERE ORDER_TS IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_BRAND_SALES_SQL = f"""{_V}
SELECT CAST(date_trunc('month', ORDER_TS_DATE) AS DATE) AS month, TRUCK_BRAND_NAME AS truck_brand_name,
       CAST(coalesce(sum(PRICE), 0) AS DECIMAL(38,4)) AS sales, count(*) AS lines,
       count(DISTINCT ORDER_ID) AS orders
FROM v GROUP BY 1, 2
"""

FRANCHISE_REVENUE_SQL = f"""{_V}
SELECT FRANCHISE_ID AS franchise_id, CAST(year(ORDER_TS_DATE) AS INTEGER) AS year,
       FRANCHISEE_FIRST_NAME AS franchisee_first_name, FRANCHISEE_LAST_NAME AS franchisee_last_name,
       CAST(coalesce(sum(PRICE), 0) AS DECIMAL(38,4)) AS sales, count(DISTINCT ORDER_ID) AS orders,
       count(DISTINCT TRUCK_ID) AS trucks
FROM v GROUP BY 1, 2, 3, 4
"""

MENU_ITEM_MARGIN_SQL = f"""{_V},
s AS (SELECT MENU_ITEM_ID, MENU_ITEM_NAME, TRUCK_BRAND_NAME, sum(QUANTITY) AS units,
             sum(PRICE) AS revenue FROM v WHERE PRICE IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.MENU_ITEM_ID AS menu_item_id, s.MENU_ITEM_NAME AS menu_item_name,
       s.TRUCK_BRAND_NAME AS truck_brand_name, CAST(s.units AS BIGINT) AS units,
       CAST(s.revenue AS DECIMAL(38,4)) AS revenue,
       CAST(s.units * m.cost_of_goods_usd AS DECIMAL(38,4)) AS cost,
       CAST(s.revenue - s.units * m.cost_of_goods_usd AS DECIMAL(38,4)) AS margin
FROM s JOIN menu m ON s.MENU_ITEM_ID = m.menu_item_id
"""

TOP_ITEMS_PER_CITY_SQL = f"""{_V},
r AS (SELECT PRIMARY_CITY AS city_name, COUNTRY AS country_desc, MENU_ITEM_ID AS menu_item_id,
             MENU_ITEM_NAME AS menu_item_name, CAST(coalesce(sum(PRICE), 0) AS DECIMAL(38,4)) AS revenue
      FROM v GROUP BY 1, 2, 3, 4),
k AS (SELECT *, row_number() OVER (PARTITION BY city_name, country_desc
                                   ORDER BY revenue DESC, menu_item_id) AS rank FROM r)
SELECT city_name, country_desc, CAST(rank AS INTEGER) AS rank, menu_item_id, menu_item_name, revenue
FROM k WHERE rank <= 5
"""

TRUCK_DAILY_SALES_SQL = f"""{_V}
SELECT TRUCK_ID AS truck_id, ORDER_TS_DATE AS date, CAST(coalesce(sum(PRICE), 0) AS DECIMAL(38,4)) AS sales,
       count(DISTINCT ORDER_ID) AS orders, count(*) AS lines
FROM v GROUP BY 1, 2
"""

CITY_SALES_ROLLUP_SQL = f"""{_V},
c AS (SELECT CAST(year(ORDER_TS_DATE) AS INTEGER) AS year, COUNTRY AS country_desc,
             PRIMARY_CITY AS city_name, coalesce(sum(PRICE), 0) AS sales FROM v GROUP BY 1, 2, 3)
SELECT year, 'city' AS level, country_desc, city_name, CAST(sales AS DECIMAL(38,4)) AS sales FROM c
UNION ALL
SELECT year, 'country', country_desc, NULL, CAST(sum(sales) AS DECIMAL(38,4)) FROM c GROUP BY year, country_desc
UNION ALL
SELECT year, 'year', NULL, NULL, CAST(sum(sales) AS DECIMAL(38,4)) FROM c GROUP BY year
"""

ROLLING_7DAY_CITY_SALES_SQL = f"""{_S}
SELECT a.DATE AS date, a.CITY_NAME AS city_name, a.COUNTRY_DESC AS country_desc,
       a.DAILY_SALES AS daily_sales, CAST(sum(b.DAILY_SALES) AS DECIMAL(38,4)) AS rolling_sales,
       CAST(count(*) AS INTEGER) AS days
FROM s a JOIN s b ON a.CITY_NAME IS NOT DISTINCT FROM b.CITY_NAME
  AND a.COUNTRY_DESC IS NOT DISTINCT FROM b.COUNTRY_DESC
  AND b.DATE BETWEEN a.DATE - INTERVAL 6 DAY AND a.DATE
WHERE a.DATE IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

CITY_RANK_PER_DAY_SQL = f"""{_S}
SELECT DATE AS date, CITY_NAME AS city_name, COUNTRY_DESC AS country_desc, DAILY_SALES AS daily_sales,
       CAST(rank() OVER (PARTITION BY DATE ORDER BY DAILY_SALES DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY DATE) AS INTEGER) AS cities
FROM s WHERE DATE IS NOT NULL
"""

YEAR_OVER_YEAR_CITY_SALES_SQL = f"""{_V},
y AS (SELECT PRIMARY_CITY AS city_name, COUNTRY AS country_desc, CAST(year(ORDER_TS_DATE) AS INTEGER) AS year,
             CAST(coalesce(sum(PRICE), 0) AS DECIMAL(38,4)) AS sales
      FROM v WHERE ORDER_TS_DATE IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.city_name, a.country_desc, a.year, a.sales, b.sales AS prior_sales,
       CASE WHEN b.sales IS NULL OR b.sales = 0 THEN NULL
            ELSE CAST(a.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.city_name IS NOT DISTINCT FROM b.city_name
  AND a.country_desc IS NOT DISTINCT FROM b.country_desc AND b.year = a.year - 1
"""
