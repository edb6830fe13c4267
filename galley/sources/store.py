"""Keyed tables stored as plain Parquet, one folder for each month.

Folders are never changed. A batch writes the months that it touches anew, and
one record in the progress log puts them in the place of the old ones. A reader
therefore sees a batch's changes whole or not at all, and a writer that stops
leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.session import UNSORTED_WRITE_CONF, scoped_conf

PARTITION_COLUMN = "_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def month_key(date_col: Column | str) -> Column:
    """yyyymm as an int (null for a null date): the partition of a row."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 100 + F.month(d)).cast("int").alias(PARTITION_COLUMN)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def fresh_folder(base: str, name: str) -> str:
    """A never-used folder below ``base``: one per attempt, never reused."""
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex[:12]}"


PROGRESS_FIELDS = ["job", "batch", "step", "path", "rows", "recorded_at"]


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class ProgressLog:
    """Append-only record of finished steps of a stateful job.

    Each record is one small JSON file in the log folder, written under a
    temporary name and renamed into place, so it appears whole or not at
    all: a step counts as done exactly when its record exists. Records are
    written by the Spark driver through the cluster file system, without a
    Spark job; a job has a single writer, so the log is read once per object.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._cache: list[dict] | None = None

    def records(self) -> list[dict]:
        """All records in the order they were written."""
        if self._cache is None:
            self._cache = []
            root, fs = _filesystem(self.spark, self.path)
            if fs.exists(root):
                names = sorted(st.getPath().getName() for st in fs.listStatus(root)
                               if st.getPath().getName().endswith(".json"))
                for name in names:
                    stream = fs.open(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                        f"{self.path}/{name}"))
                    try:
                        text = bytes(stream.readAllBytes()).decode("utf-8")
                    finally:
                        stream.close()
                    self._cache.append(json.loads(text))
        return list(self._cache)

    def find(self, job: str, batch: str, step: str) -> dict | None:
        for r in self.records():
            if r["job"] == job and r["batch"] == batch and r["step"] == step:
                return r
        return None

    def record(self, job: str, batch: str, step: str, path: str | None = None,
               rows: int | None = None, **details: dict) -> None:
        """Record a finished step, with ``details`` that only it has."""
        entry = dict(zip(PROGRESS_FIELDS, (job, batch, step, path, rows,
                                           dt.datetime.now().isoformat()))) | details
        seq = len(self.records())
        name = f"{seq:08d}-{uuid.uuid4().hex[:8]}.json"
        tmp, fs = _filesystem(self.spark, f"{self.path}/_tmp-{name}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(entry).encode("utf-8")))
        finally:
            out.close()
        final, _ = _filesystem(self.spark, f"{self.path}/{name}")
        if not fs.rename(tmp, final):
            raise OSError(f"could not record progress in {self.path}")
        self._cache.append(entry)


class MonthlyTable:
    """A table with the columns of ``schema``, stored by the month of ``date``.

    ``job`` names it in the progress log. Its folders lie below ``path``."""

    def __init__(self, log: ProgressLog, job: str, path: str, schema: T.StructType, date: Column | str):
        self.spark, self.log, self.job = log.spark, log, job
        self.path, self.schema, self.date = path.rstrip("/"), schema, date

    def folders(self) -> dict[str, str]:
        """Where each month's rows are, by the name of its partition."""
        found: dict[str, str] = {}
        for r in self.log.records():
            if r["job"] == self.job and r["step"] == "published":
                for month, filled in r["months"].items():
                    found.pop(month, None)
                    if filled:
                        found[month] = f"{r['path']}/{PARTITION_COLUMN}={month}"
        return found

    def exists(self) -> bool:
        return any(r["job"] == self.job and r["step"] == "published" for r in self.log.records())

    def rows(self, months: list[int | None] | None = None) -> DataFrame:
        """The table's rows, or only those of some months; other folders are not read."""
        names = None if months is None else {_month_name(m) for m in months}
        return self.read([path for month, path in self.folders().items() if names is None or month in names])

    def fingerprints(self) -> dict[str, tuple]:
        """Each month's number of rows and the sum of their hashes, by the name of its partition.
        One pass over the table tells whether any row differs from an earlier pass."""
        if not self.folders():
            return {}
        row = F.xxhash64(*self.schema.names).cast("decimal(38,0)")
        found = self.rows().groupBy(month_key(self.date).alias("m")).agg(F.count("*"), F.sum(row)).collect()
        return {_month_name(month): (n, total) for month, n, total in found}

    def read(self, paths: list[str]) -> DataFrame:
        """The rows in some of the table's folders, also in replaced ones."""
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, bid: str, months: list[int | None], rows: Callable[[], DataFrame],
                on_step: Callable[[str, str], None]) -> None:
        """Put ``rows()`` in the place of all rows of the given months, once per batch."""
        if self.log.find(self.job, bid, "published"):
            return
        path = f"{self.path}/{uuid.uuid4().hex[:8]}"
        new = rows().withColumn(PARTITION_COLUMN, month_key(self.date))
        with scoped_conf(self.spark, UNSORTED_WRITE_CONF):
            new.write.partitionBy(PARTITION_COLUMN).parquet(path, compression="zstd")
        on_step(f"{self.job}_staged", bid)
        written = _subfolders(self.spark, path)
        self.log.record(self.job, bid, "published", path,
                        months={m: f"{PARTITION_COLUMN}={m}" in written for m in map(_month_name, months)})
        on_step(f"{self.job}_published", bid)

    def location(self) -> str:
        """One path pattern that matches the folders of this version and no others."""
        writes: dict[str, list[str]] = {}
        for month, folder in sorted(self.folders().items()):
            writes.setdefault(folder.split("/")[-2], []).append(month)
        parts = [f"{write}/{PARTITION_COLUMN}={{{','.join(months)}}}" for write, months in writes.items()]
        return f"{self.path}/{{{','.join(parts)}}}" if parts else f"{self.path}/empty"


def _month_name(month: int | None) -> str:
    return NO_MONTH if month is None else str(month)


def _subfolders(spark: SparkSession, path: str) -> set[str]:
    root, fs = _filesystem(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()}


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    folder, fs = _filesystem(spark, path)
    fs.delete(folder, True)
