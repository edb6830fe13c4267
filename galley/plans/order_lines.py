"""Keyed changes and upserts of the current order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.operators.changes import changes_of_pairs
from galley.operators.upsert import upsert
from galley.plans.flattened import (
    CURRENT_LINES_SQL,
    FLATTENED_VIEW_SQL,
    LINE_COLUMNS,
    current_order_lines,
    flattened_view_sql_up_to,
    line_versions,
)


def current_line_changes(order_detail: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """Net changes of the current lines between deliveries up to ``old_year``
    and up to ``new_year``, keyed by order_detail_id; ``year`` alone does not
    make a change. Both versions of a line come from one pass over the lines."""
    payload = [c for c in LINE_COLUMNS if c not in ("order_detail_id", "year")]
    return changes_of_pairs(line_versions(order_detail, old_year, new_year, LINE_COLUMNS), LINE_COLUMNS, payload)


def upsert_delivery(order_detail: DataFrame, target_year: int, source_year: int,
                    target_stamp: dt.datetime, as_of: dt.datetime | None) -> DataFrame:
    """Current lines up to ``target_year`` (stamped ``target_stamp``) with the
    lines delivered in ``source_year`` upserted (stamped ``as_of``)."""
    target = (current_order_lines(order_detail.where(F.col("year") <= target_year))
              .withColumn("meta_updated_at", F.lit(target_stamp).cast("timestamp_ntz")))
    source = order_detail.where(F.col("year") == source_year)
    return upsert(target, source, ["order_detail_id"], "meta_updated_at", as_of)


def _lines_up_to(year: int) -> str:
    return CURRENT_LINES_SQL.replace("FROM order_detail)", f"FROM order_detail WHERE year <= {year})")


def table_changes_sql(old_year: int = 2021, new_year: int = 2024) -> str:
    payload = [c for c in LINE_COLUMNS if c not in ("order_detail_id", "year")]
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in payload)
    return f"""
WITH o AS ({_lines_up_to(old_year)}), n AS ({_lines_up_to(new_year)}),
j AS (SELECT o.order_detail_id AS ko, n.order_detail_id AS kn, NOT ({same}) AS diff
      FROM o FULL OUTER JOIN n ON o.order_detail_id = n.order_detail_id)
SELECT {", ".join("o." + c for c in LINE_COLUMNS)}, 'DELETE' AS _change_action,
       (j.kn IS NOT NULL) AS _change_is_update
FROM j JOIN o ON j.ko = o.order_detail_id WHERE j.kn IS NULL OR j.diff
UNION ALL
SELECT {", ".join("n." + c for c in LINE_COLUMNS)}, 'INSERT', (j.ko IS NOT NULL)
FROM j JOIN n ON j.kn = n.order_detail_id WHERE j.ko IS NULL OR j.diff
"""


def view_changes_sql(old_year: int = 2021, new_year: int = 2024) -> str:
    from galley.plans.flattened import VIEW_COLUMNS
    payload = [c for c in VIEW_COLUMNS if c != "ORDER_DETAIL_ID"]
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in payload)
    return f"""
WITH o AS ({flattened_view_sql_up_to(old_year)}), n AS ({flattened_view_sql_up_to(new_year)}),
j AS (SELECT o.ORDER_DETAIL_ID AS ko, n.ORDER_DETAIL_ID AS kn, NOT ({same}) AS diff
      FROM o FULL OUTER JOIN n ON o.ORDER_DETAIL_ID = n.ORDER_DETAIL_ID)
SELECT o.*, 'DELETE' AS _change_action, (j.kn IS NOT NULL) AS _change_is_update
FROM j JOIN o ON j.ko = o.ORDER_DETAIL_ID WHERE j.kn IS NULL OR j.diff
UNION ALL
SELECT n.*, 'INSERT', (j.ko IS NOT NULL)
FROM j JOIN n ON j.kn = n.ORDER_DETAIL_ID WHERE j.ko IS NULL OR j.diff
"""


def changed_dates_sql() -> str:
    return f"""
WITH c AS ({view_changes_sql(2021, 2024)})
SELECT ORDER_TS_DATE AS DATE, count(*) AS change_rows,
       count(*) FILTER (WHERE _change_action = 'INSERT') AS inserts
FROM c GROUP BY 1
"""


def upsert_delivery_sql(target_stamp: str, as_of: str, target_year: int = 2021,
                        source_year: int = 2022) -> str:
    cols = ", ".join(LINE_COLUMNS)
    return f"""
WITH t AS ({_lines_up_to(target_year)}),
s AS (SELECT DISTINCT {cols} FROM order_detail WHERE year = {source_year})
SELECT {cols}, TIMESTAMP '{target_stamp}' AS meta_updated_at FROM t
WHERE order_detail_id NOT IN (SELECT order_detail_id FROM s)
UNION ALL
SELECT {cols}, TIMESTAMP '{as_of}' FROM s
"""


def stamped_view_sql(as_of: str) -> str:
    return f"SELECT *, TIMESTAMP '{as_of}' AS META_UPDATED_AT FROM ({FLATTENED_VIEW_SQL}) v"


def delta_mode_metrics_sql(years: list[int], weather_sql: str) -> str:
    """DuckDB twin of the literal refresh: per batch, the change rows alone
    set each touched group's sales; the latest batch touching a group wins."""
    parts, prev = [], min(years) - 1
    for y in years:
        parts.append(f"""SELECT {y} AS batch, ORDER_TS_DATE AS DATE, PRIMARY_CITY AS CITY_NAME,
       COUNTRY AS COUNTRY_DESC, coalesce(sum(PRICE), 0) AS sales
FROM ({view_changes_sql(prev, y)}) c{y} GROUP BY 2, 3, 4""")
        prev = y
    batches = "\nUNION ALL\n".join(parts)
    return f"""
WITH b AS ({batches}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY DATE, CITY_NAME, COUNTRY_DESC
                                                     ORDER BY batch DESC) AS rn FROM b) t WHERE rn = 1),
w AS ({weather_sql})
SELECT last.DATE, last.CITY_NAME, last.COUNTRY_DESC, CAST(last.sales AS DECIMAL(38,4)) AS DAILY_SALES,
       w.AVG_TEMPERATURE_FAHRENHEIT, w.AVG_TEMPERATURE_CELSIUS, w.AVG_PRECIPITATION_INCHES,
       w.AVG_PRECIPITATION_MILLIMETERS, w.MAX_WIND_SPEED_100M_MPH
FROM last LEFT JOIN w ON last.DATE = w.DATE AND last.CITY_NAME = w.CITY_NAME
  AND last.COUNTRY_DESC = w.COUNTRY_DESC
"""
