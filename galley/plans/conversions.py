"""The analytics layer's conversion functions, applied to all delivered values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.functions.registry import ANALYTICS_FUNCTIONS, call_by_name, create_analytics_functions

VALUE = "decimal(35,4)"


def converted_values(history_day: DataFrame, users: list[DataFrame]) -> DataFrame:
    """Each different value that the stored functions are used on, with its result.

    Temperatures, precipitation and whole salaries; nulls and salaries that are no
    numbers are left out. The functions are created first, if need be.
    """
    create_analytics_functions(history_day.sparkSession)
    salaries = reduce(DataFrame.unionByName, [u.select("salary") for u in users])
    finite = salaries.where("not isnan(salary) and abs(salary) < double('infinity')")
    inputs = [history_day.select("avg_temperature_air_2m_f"), history_day.select("tot_precipitation_in"),
              finite.select(F.round("salary").cast("bigint"))]
    results = []
    for name, values in zip(ANALYTICS_FUNCTIONS, inputs):
        values = values.toDF("x").where("x is not null").distinct()
        results.append(values.select(F.lit(name).alias("function_name"), F.col("x").cast(VALUE).alias("input_value"),
                                     call_by_name(f"analytics.{name}", "x").cast(VALUE).alias("output_value")))
    return reduce(DataFrame.unionByName, results)


CONVERTED_VALUES_SQL = """
WITH s AS (SELECT salary FROM user_detail UNION ALL SELECT salary FROM user_detail_2)
SELECT 'fahrenheit_to_celsius_udf' AS function_name, x AS input_value,
       round((x - 32) * 0.555556, 4) AS output_value
FROM (SELECT DISTINCT avg_temperature_air_2m_f AS x FROM history_day) WHERE x IS NOT NULL
UNION ALL
SELECT 'inch_to_millimeter_udf', x, round(x * 25.4, 4)
FROM (SELECT DISTINCT tot_precipitation_in AS x FROM history_day) WHERE x IS NOT NULL
UNION ALL
SELECT 'salary_to_tl', x, x * 30 FROM (SELECT DISTINCT CAST(round(salary) AS BIGINT) AS x FROM s
                                       WHERE isfinite(salary))
"""
