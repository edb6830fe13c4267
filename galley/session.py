"""Session and working-folder helpers."""

from __future__ import annotations

import functools
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every galley job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes (splitting skewed join partitions and
# coalescing small ones towards the advisory size), scans read large splits,
# and timestamps are read without zones. The initial shuffle partition count
# is left to the deployment: set it high (data size / advisory size) and let
# adaptive execution coalesce.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "galley", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with galley's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stateful jobs keep their tables and progress below it, so that the work
    survives the loss of any executor. It must be set by the deployment.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, never-used folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/galley-{job_name}-{uuid.uuid4().hex[:12]}"


# Lets adaptive execution coalesce the partitions of plans that a job caches
# for its own reuse (Spark keeps cached plans' partitioning by default, so a
# cached small frame would otherwise keep every shuffle partition).
# Ids compress to a twentieth of the memory that sorting them takes. Tasks therefore get
# small shares of a shuffle, which they can sort without spilling, however large the table.
CACHED_PLAN_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
}


# Lets a task that writes folders by month or year keep one file open in each, instead
# of sorting all of its rows first. With more folders than this it sorts the rest.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


@contextmanager
def scoped_conf(spark: SparkSession, conf: dict[str, str]):
    """Apply runtime SQL settings for the duration of a block, then restore
    the session's previous values."""
    previous = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _with_conf(conf: dict[str, str], fn):
    @functools.wraps(fn)
    def wrapper(spark, *args, **kwargs):
        with scoped_conf(spark, conf):
            return fn(spark, *args, **kwargs)
    return wrapper


def with_cached_plan_coalescing(fn):
    """Run ``fn(spark, ...)`` with ``CACHED_PLAN_CONF`` applied."""
    return _with_conf(CACHED_PLAN_CONF, fn)


def with_unsorted_writes(fn):
    """Run ``fn(spark, ...)`` with ``UNSORTED_WRITE_CONF`` applied."""
    return _with_conf(UNSORTED_WRITE_CONF, fn)
