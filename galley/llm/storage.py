"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from galley.session import new_run_dir


def written(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write a frame once and read it back.

    This cuts its lineage, survives lost executors, and tells the optimizer its
    real size, so that only small tables are broadcast in later joins.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
