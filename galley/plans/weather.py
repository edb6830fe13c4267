"""Daily weather per city, from postal-area observations.

Observations are joined to their postal area on (postal_code, country) and to
the city row on (iso_country, city), then averaged per date, city and full
country name. Both lookup tables are small and fixed, so they broadcast; the
observations are aggregated with a map-side partial aggregate before the one
shuffle on (date, city, country).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.functions.units import fahrenheit_to_celsius, inch_to_millimeter

WEATHER_METRIC_COLUMNS = [
    "AVG_TEMPERATURE_FAHRENHEIT", "AVG_TEMPERATURE_CELSIUS", "AVG_PRECIPITATION_INCHES",
    "AVG_PRECIPITATION_MILLIMETERS", "MAX_WIND_SPEED_100M_MPH",
]
METRIC_TYPE = "decimal(38,2)"


def exact_mean(c: Column | str) -> Column:
    """Mean of a decimal column, null-ignoring, exact to 14 places.

    Spark's ``avg`` rounds the mean to the input scale + 4 before any later
    rounding; dividing the exact sum ourselves at a wider scale keeps a later
    two-place rounding faithful to the true mean.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("decimal(28,6)"), F.count(c).cast("decimal(12,0)"))


def mean_rounded(c: Column | str, scale: int = 2) -> Column:
    """Exact mean rounded half away from zero to ``scale`` places."""
    return F.round(exact_mean(c), scale).cast(METRIC_TYPE)


def weather_harmonized(history_day: DataFrame, postal_codes: DataFrame,
                       country: DataFrame) -> DataFrame:
    """One row per observation that maps to a city, with converted units."""
    areas = postal_codes.select(F.col("postal_code").alias("_pc"),
                                F.col("country").alias("_pc_country"),
                                F.col("city_name"))
    cities = country.select(F.col("iso_country").alias("_iso"), F.col("city").alias("_city"),
                            F.col("country").alias("country_desc"))
    joined = (history_day
              .join(areas, (F.col("postal_code") == F.col("_pc"))
                    & (F.col("country") == F.col("_pc_country")))
              .join(cities, (F.col("_pc_country") == F.col("_iso"))
                    & (F.col("city_name") == F.col("_city"))))
    return joined.select(
        "date_valid_std", "postal_code", F.col("_pc_country").alias("iso_country"), "city_name",
        "country_desc",
        F.col("avg_temperature_air_2m_f").alias("temperature_f"),
        fahrenheit_to_celsius("avg_temperature_air_2m_f").alias("temperature_c"),
        F.col("tot_precipitation_in").alias("precipitation_in"),
        inch_to_millimeter("tot_precipitation_in").alias("precipitation_mm"),
        "max_wind_speed_100m_mph",
    )


def aggregate_weather(harmonized: DataFrame) -> DataFrame:
    """Five daily metrics per (date, city, country) from harmonized rows."""
    return (harmonized
            .groupBy(F.col("date_valid_std").alias("DATE"), F.col("city_name").alias("CITY_NAME"),
                     F.col("country_desc").alias("COUNTRY_DESC"))
            .agg(mean_rounded("temperature_f").alias("AVG_TEMPERATURE_FAHRENHEIT"),
                 mean_rounded("temperature_c").alias("AVG_TEMPERATURE_CELSIUS"),
                 mean_rounded("precipitation_in").alias("AVG_PRECIPITATION_INCHES"),
                 mean_rounded("precipitation_mm").alias("AVG_PRECIPITATION_MILLIMETERS"),
                 F.max("max_wind_speed_100m_mph").cast(METRIC_TYPE).alias("MAX_WIND_SPEED_100M_MPH")))


def daily_city_weather(history_day: DataFrame, postal_codes: DataFrame, country: DataFrame,
                       dates: DataFrame | None = None) -> DataFrame:
    """Daily city weather; with ``dates`` (one DATE column), only those dates.

    Restricting to dates is a left-semi join applied to the observations
    before the aggregation, so untouched days are never aggregated.
    """
    obs = history_day
    if dates is not None:
        obs = obs.join(dates.select(F.col("DATE").alias("date_valid_std")).distinct(),
                       "date_valid_std", "left_semi")
    return aggregate_weather(weather_harmonized(obs, postal_codes, country))


WEATHER_HARMONIZED_SQL = """
SELECT h.date_valid_std, h.postal_code, p.country AS iso_country, p.city_name,
       c.country AS country_desc, h.avg_temperature_air_2m_f AS temperature_f,
       CAST(round(CAST((h.avg_temperature_air_2m_f - 32) AS DECIMAL(31,4)) * CAST(0.555556 AS DECIMAL(6,6)), 4) AS DECIMAL(35,4)) AS temperature_c,
       h.tot_precipitation_in AS precipitation_in,
       CAST(round(CAST(h.tot_precipitation_in AS DECIMAL(31,4)) * CAST(25.4 AS DECIMAL(3,1)), 4) AS DECIMAL(35,4)) AS precipitation_mm,
       h.max_wind_speed_100m_mph
FROM history_day h
JOIN postal_codes p ON h.postal_code = p.postal_code AND h.country = p.country
JOIN country c ON p.country = c.iso_country AND p.city_name = c.city
"""

DAILY_CITY_WEATHER_SQL = f"""
WITH w AS ({WEATHER_HARMONIZED_SQL})
SELECT date_valid_std AS DATE, city_name AS CITY_NAME, country_desc AS COUNTRY_DESC,
  CAST(round(CAST(avg(temperature_f) AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS AVG_TEMPERATURE_FAHRENHEIT,
  CAST(round(CAST(avg(temperature_c) AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS AVG_TEMPERATURE_CELSIUS,
  CAST(round(CAST(avg(precipitation_in) AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS AVG_PRECIPITATION_INCHES,
  CAST(round(CAST(avg(precipitation_mm) AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS AVG_PRECIPITATION_MILLIMETERS,
  CAST(max(max_wind_speed_100m_mph) AS DECIMAL(38,2)) AS MAX_WIND_SPEED_100M_MPH
FROM w GROUP BY 1, 2, 3
"""
