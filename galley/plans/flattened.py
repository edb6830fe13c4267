"""The flattened order-line view and the current versions it is built from.

Order lines can be delivered several times: as exact copies within one yearly
delivery folder, or again in a later folder as a correction. The *current*
line is the version from the latest folder. Headers are delivered as exact
copies only. The flattened view joins each current line to its header, the
header's truck and its franchisee, the header's location and the line's menu
item; a line failing any join is left out (see ``order_line_quarantine``).

Plan shape: the four dimension tables are small, fixed-size tables; Spark's
size-checked automatic broadcast joins them to the headers and lines without
a shuffle (and falls back to a sort-merge join if one ever outgrows the
threshold). Lines and headers meet *before* that in the single shuffle join, so
only ids and numbers cross the network, and no names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.operators.current import latest_per_key

LINE_COLUMNS = ["order_detail_id", "order_id", "menu_item_id", "discount_id", "line_number",
                "quantity", "unit_price", "price", "year"]
HEADER_COLUMNS = ["order_id", "truck_id", "location_id", "customer_id", "discount_id",
                  "order_channel", "order_ts", "order_currency", "order_amount",
                  "order_tax_amount", "order_discount_amount", "order_total", "year"]

# The 25 columns of the flattened order-line view, in view order.
VIEW_COLUMNS = [
    "ORDER_ID", "TRUCK_ID", "ORDER_TS", "ORDER_TS_DATE", "ORDER_DETAIL_ID", "LINE_NUMBER",
    "TRUCK_BRAND_NAME", "MENU_TYPE", "PRIMARY_CITY", "REGION", "COUNTRY", "FRANCHISE_FLAG",
    "FRANCHISE_ID", "FRANCHISEE_FIRST_NAME", "FRANCHISEE_LAST_NAME", "LOCATION_ID",
    "MENU_ITEM_ID", "MENU_ITEM_NAME", "QUANTITY", "UNIT_PRICE", "PRICE", "ORDER_AMOUNT",
    "ORDER_TAX_AMOUNT", "ORDER_DISCOUNT_AMOUNT", "ORDER_TOTAL",
]
VIEW_KEY = "ORDER_DETAIL_ID"


def current_order_lines(order_detail: DataFrame) -> DataFrame:
    """One row per order_detail_id: the version from the greatest delivery year."""
    return latest_per_key(order_detail, ["order_detail_id"], "year")


def current_order_headers(order_header: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order_id. Repeated header deliveries are exact copies, so a
    hash ``distinct`` (combined map-side) is enough. With ``columns``, only
    order_id and those columns are kept *before* the distinct, so the scan
    and the shuffle carry just what the caller needs."""
    if columns is not None:
        order_header = order_header.select("order_id", *[c for c in columns if c != "order_id"])
    return order_header.distinct()


# Line and header columns the flattened view carries.
VIEW_LINE_COLUMNS = ["order_detail_id", "order_id", "menu_item_id", "line_number", "quantity", "unit_price", "price"]
VIEW_HEADER_COLUMNS = ["truck_id", "location_id", "order_ts", "order_amount", "order_tax_amount",
                       "order_discount_amount", "order_total"]


def line_versions(order_detail: DataFrame, old_year: int | None, new_year: int, columns: list[str]) -> DataFrame:
    """Each line's current version after ``old_year`` as struct ``_old`` (null if it
    had none) and after ``new_year`` as ``_new``, from one pass over the lines."""
    row = F.struct(*columns)
    before = F.lit(None).cast("int") if old_year is None else F.when(F.col("year") <= old_year, F.col("year"))
    return (delivered_up_to(order_detail, new_year).groupBy("order_detail_id")
            .agg(F.max_by(row, before).alias("_old"), F.max_by(row, "year").alias("_new")))


def delivered_up_to(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of the delivery folders up to and including ``year`` (all if None)."""
    return df if year is None else df.where(F.col("year") <= F.lit(year))


def describe(rows: DataFrame, truck: DataFrame, franchise: DataFrame, locations: DataFrame, menu: DataFrame,
             carried: Iterable[str] = (), how: str = "inner") -> DataFrame:
    """The 25-column view of order lines that have their header's columns, followed
    by the columns that ``carried`` names.

    A ``left`` join keeps lines that cannot be sold. ``carried`` may then name ``_has_franchise``
    (the truck's), ``_has_location`` and ``_has_item``, which are null for a missing row. Each
    table is joined on its own: Spark takes two small ones joined first for a large one."""
    found = lambda name: F.lit(True).alias(name)
    trucks = truck.select("truck_id", "primary_city", "region", "country", "franchise_flag", "franchise_id")
    people = franchise.select("franchise_id", F.col("first_name").alias("franchisee_first_name"),
                              F.col("last_name").alias("franchisee_last_name"), found("_has_franchise"))
    items = menu.select("menu_item_id", "truck_brand_name", "menu_type", "menu_item_name", found("_has_item"))
    view = (rows.join(items, "menu_item_id", how).join(trucks, "truck_id", how).join(people, "franchise_id", how)
                .join(locations.select("location_id", found("_has_location")), "location_id", how)
                .withColumn("order_ts_date", F.to_date("order_ts")))
    return view.select(*[F.col(c).alias(c) for c in VIEW_COLUMNS], *carried)


def flatten(lines: DataFrame, headers: DataFrame, truck: DataFrame, franchise: DataFrame,
            locations: DataFrame, menu: DataFrame, carried: Iterable[str] = ()) -> DataFrame:
    """Join already-current lines and headers into the 25-column view, followed
    by the columns of either that ``carried`` names."""
    own = lambda df: [c for c in carried if c in df.columns]
    rows = lines.select(*VIEW_LINE_COLUMNS, *own(lines)).join(
        headers.select("order_id", *VIEW_HEADER_COLUMNS, *own(headers)), "order_id")
    return describe(rows, truck, franchise, locations, menu, carried)


def pos_flattened(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame,
                  franchise: DataFrame, locations: DataFrame, menu: DataFrame,
                  up_to_year: int | None = None) -> DataFrame:
    """The flattened order-line view over the deliveries up to ``up_to_year``."""
    lines = current_order_lines(delivered_up_to(order_detail, up_to_year))
    headers = current_order_headers(delivered_up_to(order_header, up_to_year), VIEW_HEADER_COLUMNS)
    return flatten(lines, headers, truck, franchise, locations, menu)


# Reasons a current line cannot be flattened, in the order they are checked.
QUARANTINE_REASONS = ["no_header", "no_truck", "no_franchise", "no_location", "no_menu_item"]


def order_line_quarantine(order_detail: DataFrame, order_header: DataFrame, truck: DataFrame,
                          franchise: DataFrame, locations: DataFrame, menu: DataFrame) -> DataFrame:
    """Current lines the view drops, each with the first join it fails.

    Every dimension lookup is a left join against a small, distinct key set,
    so the current lines are shuffled once (to meet their headers)."""
    lines = current_order_lines(order_detail).select("order_detail_id", "order_id", "menu_item_id")
    headers = (current_order_headers(order_header, ["truck_id", "location_id"])
               .withColumn("_has_header", F.lit(True)))
    trucks = truck.select("truck_id", "franchise_id").withColumn("_has_truck", F.lit(True))
    franchises = franchise.select("franchise_id").distinct().withColumn("_has_franchise", F.lit(True))
    locs = locations.select("location_id").distinct().withColumn("_has_location", F.lit(True))
    items = menu.select("menu_item_id").distinct().withColumn("_has_item", F.lit(True))
    checked = (lines.join(headers, "order_id", "left")
                    .join(trucks, "truck_id", "left")
                    .join(franchises, "franchise_id", "left")
                    .join(locs, "location_id", "left")
                    .join(items, "menu_item_id", "left"))
    reason = (F.when(F.col("_has_header").isNull(), "no_header")
               .when(F.col("_has_truck").isNull(), "no_truck")
               .when(F.col("_has_franchise").isNull(), "no_franchise")
               .when(F.col("_has_location").isNull(), "no_location")
               .when(F.col("_has_item").isNull(), "no_menu_item"))
    return (checked.select("order_detail_id", "order_id", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


# SQL of the view over raw tables named by placeholders. It is the text of
# the published harmonized view and, with plain names, the DuckDB twin.
CURRENT_LINES_TEMPLATE = """
SELECT order_detail_id, order_id, menu_item_id, discount_id, line_number, quantity,
       unit_price, price, year
FROM (SELECT *, row_number() OVER (PARTITION BY order_detail_id ORDER BY year DESC) AS rn
      FROM {order_detail}) t
WHERE rn = 1
"""

FLATTENED_VIEW_TEMPLATE = """
WITH cl AS ({current_lines}),
     ch AS (SELECT DISTINCT * FROM {order_header})
SELECT ch.order_id AS ORDER_ID, ch.truck_id AS TRUCK_ID, ch.order_ts AS ORDER_TS,
       CAST(ch.order_ts AS DATE) AS ORDER_TS_DATE, cl.order_detail_id AS ORDER_DETAIL_ID,
       cl.line_number AS LINE_NUMBER, m.truck_brand_name AS TRUCK_BRAND_NAME,
       m.menu_type AS MENU_TYPE, t.primary_city AS PRIMARY_CITY, t.region AS REGION,
       t.country AS COUNTRY, t.franchise_flag AS FRANCHISE_FLAG, t.franchise_id AS FRANCHISE_ID,
       f.first_name AS FRANCHISEE_FIRST_NAME, f.last_name AS FRANCHISEE_LAST_NAME,
       ch.location_id AS LOCATION_ID, cl.menu_item_id AS MENU_ITEM_ID,
       m.menu_item_name AS MENU_ITEM_NAME, cl.quantity AS QUANTITY, cl.unit_price AS UNIT_PRICE,
       cl.price AS PRICE, ch.order_amount AS ORDER_AMOUNT, ch.order_tax_amount AS ORDER_TAX_AMOUNT,
       ch.order_discount_amount AS ORDER_DISCOUNT_AMOUNT, ch.order_total AS ORDER_TOTAL
FROM cl
JOIN ch ON cl.order_id = ch.order_id
JOIN {truck} t ON ch.truck_id = t.truck_id
JOIN {franchise} f ON t.franchise_id = f.franchise_id
JOIN {locations} l ON ch.location_id = l.location_id
JOIN {menu} m ON cl.menu_item_id = m.menu_item_id
"""

POS_TABLE_NAMES = ["order_detail", "order_header", "truck", "franchise", "locations", "menu"]


def flattened_view_sql(names: dict[str, str] | None = None) -> str:
    """The view's SQL over the given table names (plain names by default)."""
    names = names or {t: t for t in POS_TABLE_NAMES}
    lines = CURRENT_LINES_TEMPLATE.format(order_detail=names["order_detail"])
    return FLATTENED_VIEW_TEMPLATE.format(current_lines=lines, **names)


# DuckDB twins over the raw tables (registered as views under their names).
CURRENT_LINES_SQL = CURRENT_LINES_TEMPLATE.format(order_detail="order_detail")

CURRENT_HEADERS_SQL = "SELECT DISTINCT * FROM order_header"

FLATTENED_VIEW_SQL = flattened_view_sql()

ORDER_LINE_QUARANTINE_SQL = f"""
WITH cl AS ({CURRENT_LINES_SQL}),
     ch AS ({CURRENT_HEADERS_SQL})
SELECT order_detail_id, order_id, reason FROM (
  SELECT cl.order_detail_id, cl.order_id,
    CASE WHEN ch.order_id IS NULL THEN 'no_header'
         WHEN t.truck_id IS NULL THEN 'no_truck'
         WHEN f.franchise_id IS NULL THEN 'no_franchise'
         WHEN l.location_id IS NULL THEN 'no_location'
         WHEN m.menu_item_id IS NULL THEN 'no_menu_item' END AS reason
  FROM cl
  LEFT JOIN ch ON cl.order_id = ch.order_id
  LEFT JOIN truck t ON ch.truck_id = t.truck_id
  LEFT JOIN franchise f ON t.franchise_id = f.franchise_id
  LEFT JOIN locations l ON ch.location_id = l.location_id
  LEFT JOIN menu m ON cl.menu_item_id = m.menu_item_id
) q WHERE reason IS NOT NULL
"""


def flattened_view_sql_up_to(year: int) -> str:
    """DuckDB twin of the view over the deliveries up to ``year``."""
    return (FLATTENED_VIEW_SQL
            .replace("FROM order_detail)", f"FROM order_detail WHERE year <= {year})")
            .replace("SELECT DISTINCT * FROM order_header",
                     f"SELECT DISTINCT * FROM order_header WHERE year <= {year}"))
