"""Audits of the raw deliveries: repeated rows and weather coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The daily weather span that the order period needs.
WEATHER_SPAN_START = "2019-01-01"
WEATHER_SPAN_END = "2022-12-31"


def table_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, distinct rows, repeated rows and distinct first-column keys.

    Rows are first grouped to distinct rows with their multiplicity (a
    map-side combined hash aggregate); everything else is a global aggregate
    over that much smaller frame."""
    key = df.columns[0]
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.countDistinct(key).alias("distinct_keys"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [table_duplicates(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def weather_coverage_gaps(postal_codes: DataFrame, history_day: DataFrame,
                          start: str = WEATHER_SPAN_START, end: str = WEATHER_SPAN_END) -> DataFrame:
    span_days = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1
    grouped = history_day.groupBy(*history_day.columns).agg(F.count(F.lit(1)).alias("_n"))
    in_span = F.col("date_valid_std").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    per_area = (grouped.groupBy("postal_code", "country")
                       .agg(F.countDistinct(F.when(in_span, F.col("date_valid_std"))).alias("_present"),
                            (F.sum("_n") - F.count(F.lit(1))).alias("_repeated")))
    present = F.coalesce("_present", F.lit(0)).cast("long")
    return (postal_codes.select("postal_code", "country").distinct()
            .join(per_area, ["postal_code", "country"], "left")
            .select("postal_code", "country", present.alias("present_days"),
                    (span_days - present).cast("long").alias("missing_days"),
                    F.coalesce("_repeated", F.lit(0)).cast("long").alias("repeated_rows")))


# The audited raw tables and their first (key) columns.
AUDITED_TABLES = {
    "order_header": "order_id",
    "order_detail": "order_detail_id",
    "history_day": "date_valid_std",
    "postal_codes": "postal_code",
    "user_detail": "id",
    "user_detail_2": "id",
}


def duplicate_rows_sql(tables: dict[str, str] = AUDITED_TABLES) -> str:
    parts = []
    for t, key in tables.items():
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
            f"(SELECT count(DISTINCT {key}) FROM {t}) AS distinct_keys")
    return "\nUNION ALL\n".join(parts)


WEATHER_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT postal_code, country,
                  count(DISTINCT date_valid_std) FILTER (WHERE date_valid_std BETWEEN DATE '2019-01-01' AND DATE '2022-12-31') AS present
           FROM history_day GROUP BY 1, 2),
r AS (SELECT postal_code, country, sum(c) - count(*) AS repeated
      FROM (SELECT *, count(*) AS c FROM history_day GROUP BY ALL) g GROUP BY 1, 2)
SELECT p.postal_code, p.country, coalesce(d.present, 0) AS present_days,
       1461 - coalesce(d.present, 0) AS missing_days, coalesce(r.repeated, 0) AS repeated_rows
FROM (SELECT DISTINCT postal_code, country FROM postal_codes) p
LEFT JOIN d ON p.postal_code = d.postal_code AND p.country = d.country
LEFT JOIN r ON p.postal_code = r.postal_code AND p.country = r.country
"""
