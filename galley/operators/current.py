"""Reducing delivered rows to their current version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version``.

    Written as ``row_number() = 1`` so that Spark plans a partial group limit
    before the shuffle: each map task already keeps one row per key, so
    repeated deliveries of a hot key never travel to a single reducer.
    Rows sharing key and version must be copies, which makes the pick unique.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed (null equals null), via a hash aggregate
    that combines map-side before the shuffle."""
    return df.distinct()
