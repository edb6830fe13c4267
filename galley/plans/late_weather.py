"""Weather that arrives after the sales it belongs to."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.operators.maintain import no_hook
from galley.operators.upsert import update_columns
from galley.plans import incremental as inc
from galley.plans.metrics import METRIC_KEYS
from galley.plans.weather import WEATHER_METRIC_COLUMNS, daily_city_weather


def weather_hop(spark: SparkSession, weather: DataFrame, state: inc.RefreshState, months: list[int], bid: str,
                as_of: dt.datetime | None = None, on_step: inc.Hook = no_hook) -> int:
    """Bring daily city weather of some months (as yyyymm) into the daily metrics.

    Rows whose stored weather differs take the new values and ``as_of``; sales and
    all other rows stay as they are, and weather without sales adds none. Returns
    the number of rows changed, and writes nothing if that is zero."""
    log = state.progress
    done = log.find("weather", bid, "done")
    if done:
        return int(done["rows"])
    merged = update_columns(state.metrics_table.rows(months), weather, METRIC_KEYS, WEATHER_METRIC_COLUMNS,
                            inc.STAMP, as_of).persist()
    try:
        rows = merged.where("_changed").count()
        if rows:
            state.metrics_table.replace(f"weather {bid}", months, lambda: merged.drop("_changed"), on_step)
    finally:
        merged.unpersist()
    log.record("weather", bid, "done", rows=rows)
    return rows


def refresh_by_month(spark: SparkSession, src: inc.Sources, state: inc.RefreshState, first_stamp: dt.datetime) -> None:
    """Carry all deliveries into the daily metrics without weather, stamped
    ``first_stamp``, and then each month's weather at the end of the month."""
    last = max(inc.delivery_years(src))
    inc.refresh(spark, replace(src, history_day=src.history_day.where("false")), state, [(None, last)], first_stamp)
    day = F.col("date_valid_std")
    months = src.history_day.select(F.trunc(day, "month").alias("m")).where("m is not null").distinct().collect()
    for (start,) in sorted(months):
        end = (start + dt.timedelta(days=31)).replace(day=1)
        arrived = src.history_day.where((day >= F.lit(start)) & (day < F.lit(end)))
        weather = daily_city_weather(arrived, src.postal_codes, src.country)
        weather_hop(spark, weather, state, [start.year * 100 + start.month], str(start),
                    dt.datetime.combine(end, dt.time()))
