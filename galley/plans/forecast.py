"""Daily sales forecasts and city segments from past sales and weather.

Forecast, per truck city, for each of the ``horizon`` days after the order
period:

* baseline = the city's mean sales on that weekday over the last
  ``lookback_weeks`` weeks (days without sales count as zero);
* weather adjustment = the city's sales-per-degree sensitivity (least
  squares slope of daily sales on temperature over its history) times the
  difference between the day's expected temperature (the mean of the same
  calendar day in past years) and the mean temperature of the lookback
  weeks;
* forecast = baseline + adjustment, never below zero.

Everything is grouped per city (and weekday or calendar day); future dates
are generated per city from the period end, so the work grows with cities x
horizon, not with orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY_KEYS = ["CITY_NAME", "COUNTRY_DESC"]
# Days forecast after the order period, and the weeks the baseline looks back.
FORECAST_HORIZON_DAYS = 28
LOOKBACK_WEEKS = 8
# Number of city segments and the seed of their clustering.
CITY_SEGMENTS = 4
CLUSTER_SEED = 7


def _temperature_slope(metrics: DataFrame) -> DataFrame:
    rows = metrics.where(F.col("DAILY_SALES").isNotNull()
                         & F.col("AVG_TEMPERATURE_FAHRENHEIT").isNotNull())
    t = F.col("AVG_TEMPERATURE_FAHRENHEIT").cast("double")
    s = F.col("DAILY_SALES").cast("double")
    return (rows.groupBy(*CITY_KEYS)
                .agg(F.covar_pop(s, t).alias("_cov"), F.var_pop(t).alias("_var"))
                .select(*CITY_KEYS, F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
                        .otherwise(0.0).alias("sales_per_degree")))


def daily_sales_forecast(metrics: DataFrame, weather: DataFrame,
                         horizon: int = FORECAST_HORIZON_DAYS,
                         lookback_weeks: int = LOOKBACK_WEEKS) -> DataFrame:
    sales = metrics.where(F.col("DATE").isNotNull())
    end = sales.agg(F.max("DATE")).scalar()
    start = F.date_sub(end, 7 * lookback_weeks - 1)
    recent = sales.where(F.col("DATE") >= start)
    baseline = (recent.groupBy(*CITY_KEYS, F.dayofweek("DATE").alias("_dow"))
                      .agg((F.sum("DAILY_SALES").cast("double") / F.lit(lookback_weeks))
                           .alias("baseline_sales")))
    cities = sales.select(*CITY_KEYS).distinct()
    days = cities.select(*CITY_KEYS, F.explode(F.sequence(F.date_add(end, 1),
                                                          F.date_add(end, horizon))).alias("date"))
    days = days.withColumn("_dow", F.dayofweek("date")).withColumn(
        "_md", F.date_format("date", "MM-dd"))
    wx = weather.where(F.col("AVG_TEMPERATURE_FAHRENHEIT").isNotNull())
    climate = (wx.groupBy(*CITY_KEYS, F.date_format("DATE", "MM-dd").alias("_md"))
                 .agg(F.avg(F.col("AVG_TEMPERATURE_FAHRENHEIT").cast("double"))
                      .alias("expected_temperature_f")))
    recent_temp = (wx.where((F.col("DATE") >= start) & (F.col("DATE") <= end))
                     .groupBy(*CITY_KEYS)
                     .agg(F.avg(F.col("AVG_TEMPERATURE_FAHRENHEIT").cast("double"))
                          .alias("_recent_temp")))
    joined = (days.join(baseline, CITY_KEYS + ["_dow"], "left")
                  .join(climate, CITY_KEYS + ["_md"], "left")
                  .join(recent_temp, CITY_KEYS, "left")
                  .join(_temperature_slope(sales), CITY_KEYS, "left"))
    base = F.coalesce("baseline_sales", F.lit(0.0))
    adjust = F.coalesce(F.col("sales_per_degree")
                        * (F.col("expected_temperature_f") - F.col("_recent_temp")), F.lit(0.0))
    return joined.select(
        F.col("CITY_NAME").alias("city_name"), F.col("COUNTRY_DESC").alias("country_desc"),
        "date", base.alias("baseline_sales"), "expected_temperature_f",
        F.greatest(base + adjust, F.lit(0.0)).alias("forecast_sales"))


def city_features(metrics: DataFrame) -> DataFrame:
    """Sales level, seasonality and temperature sensitivity per city."""
    sales = metrics.where(F.col("DATE").isNotNull())
    monthly = (sales.groupBy(*CITY_KEYS, F.month("DATE").alias("_m"))
                    .agg(F.avg(F.col("DAILY_SALES").cast("double")).alias("_month_mean"))
                    .groupBy(*CITY_KEYS)
                    .agg(F.stddev_pop("_month_mean").alias("_month_sd")))
    t = F.col("AVG_TEMPERATURE_FAHRENHEIT").cast("double")
    level = sales.groupBy(*CITY_KEYS).agg(
        F.avg(F.col("DAILY_SALES").cast("double")).alias("avg_daily_sales"),
        F.corr(F.col("DAILY_SALES").cast("double"), t).alias("_corr"))
    seasonality = F.when(F.col("avg_daily_sales") != 0,
                         F.col("_month_sd") / F.abs(F.col("avg_daily_sales"))).otherwise(0.0)
    corr = F.when(F.isnan("_corr") | F.col("_corr").isNull(), 0.0).otherwise(F.col("_corr"))
    return (level.join(monthly, CITY_KEYS)
                 .select(*CITY_KEYS, "avg_daily_sales",
                         F.coalesce(seasonality, F.lit(0.0)).alias("seasonality"),
                         corr.alias("temperature_correlation")))


FEATURES = ["avg_daily_sales", "seasonality", "temperature_correlation"]


def fit_city_segments(features: DataFrame, k: int = CITY_SEGMENTS, seed: int = CLUSTER_SEED):
    """Standardize the features and cluster them with k-means; returns the
    fitted pipeline model and the assigned rows (with ``scaled``)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="scaled", withMean=True, withStd=True),
        KMeans(featuresCol="scaled", predictionCol="_cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    return model, model.transform(features)


def city_clusters(metrics: DataFrame, k: int = CITY_SEGMENTS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Cities in k segments, numbered from 1 by ascending mean sales level."""
    _, assigned = fit_city_segments(city_features(metrics), k, seed)
    order = (assigned.groupBy("_cluster").agg(F.avg("avg_daily_sales").alias("_lvl"))
                     .withColumn("segment", F.dense_rank().over(Window.orderBy("_lvl", "_cluster"))))
    return (assigned.join(order, "_cluster")
                    .select(F.col("CITY_NAME").alias("city_name"),
                            F.col("COUNTRY_DESC").alias("country_desc"),
                            *FEATURES, F.col("segment").cast("int").alias("segment")))
