"""Loading delivered files into raw tables, each file exactly once.

Loads are Structured Streaming queries from a file source to a Parquet file
sink, run with ``trigger(availableNow=True)``: each run takes every file not
yet processed and stops. The checkpoint records which files were taken and
the sink's commit log records which output files belong to the table, so a
run that stops at any point can be rerun without losing or duplicating rows,
and a run with no new files writes nothing. Readers of the table see only
committed output.

Loading a few yearly folders first and the whole table later uses the same
checkpoint for both queries: files already taken are skipped.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.session import with_unsorted_writes
from galley.sources.raw_schemas import expected_struct, require_raw_schema
from galley.sources.tables import ANY_AGE

# Raw-layer schema of each loaded table; the user extracts land in two
# separate schemas under the same table name.
RAW_LAYOUT = {
    "country": ("raw_pos", "country"),
    "franchise": ("raw_pos", "franchise"),
    "locations": ("raw_pos", "locations"),
    "menu": ("raw_pos", "menu"),
    "truck": ("raw_pos", "truck"),
    "order_header": ("raw_pos", "order_header"),
    "order_detail": ("raw_pos", "order_detail"),
    "user_detail": ("raw_user", "user_detail"),
    "user_detail_2": ("raw_user_2", "user_detail"),
}
# Tables delivered in yearly folders (year=YYYY below the table folder).
YEARLY_TABLES = ["order_header", "order_detail"]
# The yearly folders loaded before the whole tables.
FIRST_YEARS = [2019, 2020, 2021]


@dataclass
class RawLayer:
    """Where raw tables and their load checkpoints live."""
    warehouse: str

    def table_path(self, source_name: str) -> str:
        schema, table = RAW_LAYOUT[source_name]
        return f"{self.warehouse.rstrip('/')}/{schema}/{table}"

    def checkpoint(self, source_name: str) -> str:
        schema, table = RAW_LAYOUT[source_name]
        return f"{self.warehouse.rstrip('/')}/_load_checkpoints/{schema}/{table}"

    def read(self, spark: SparkSession, source_name: str) -> DataFrame:
        """A loaded table with its columns in delivered order."""
        df = spark.read.parquet(self.table_path(source_name))
        return df.select(*expected_struct(source_name).names)


def _source_path(source_dir: str, years: list[int] | None) -> str:
    if not years:
        return source_dir
    return f"{source_dir.rstrip('/')}/year={{{','.join(str(y) for y in sorted(years))}}}"


def start_load(spark: SparkSession, source_dir: str, schema: T.StructType, table_path: str,
               checkpoint: str, years: list[int] | None = None,
               max_files_per_trigger: int | None = None, partition_by: list[str] | None = None):
    """Start an ``availableNow`` load of the new files; returns the query.

    ``partition_by`` lays the table out in folders by those columns (the
    delivery ``year`` for the order tables), so readers of some deliveries
    prune the others at the scan."""
    reader = spark.readStream.schema(schema).options(basePath=source_dir, maxFileAge=ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(_source_path(source_dir, years))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.option("path", table_path).trigger(availableNow=True).start()


@with_unsorted_writes
def load_files_once(spark: SparkSession, source_dir: str, schema: T.StructType,
                    table_path: str, checkpoint: str, years: list[int] | None = None,
                    max_files_per_trigger: int | None = None,
                    stop_after_batches: int | None = None) -> None:
    """Append every not-yet-loaded file under ``source_dir`` to the table.

    ``years`` restricts the run to those yearly folders (the ``year`` column
    comes from the folder names). ``stop_after_batches`` stops the run after
    that many micro-batches, as an interrupted run would."""
    partition_by = ["year"] if "year" in schema.names else None
    query = start_load(spark, source_dir, schema, table_path, checkpoint, years,
                       max_files_per_trigger, partition_by)
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        finished = {p["batchId"] for p in query.recentProgress}
        if len(finished) >= stop_after_batches:
            query.stop()
            break
        time.sleep(0.05)


def start_table_load(spark: SparkSession, layer: RawLayer, source_name: str, source_dir: str,
                     years: list[int] | None = None):
    """Check the delivered schema (from the file footers), then start loading
    the table's new files; returns the running query."""
    found = spark.read.option("basePath", source_dir).parquet(_source_path(source_dir, years)).schema
    require_raw_schema(source_name, found)
    return start_load(spark, source_dir, expected_struct(source_name),
                      layer.table_path(source_name), layer.checkpoint(source_name), years,
                      partition_by=["year"] if source_name in YEARLY_TABLES else None)


@with_unsorted_writes
def load_table(spark: SparkSession, layer: RawLayer, source_name: str, source_dir: str,
               years: list[int] | None = None) -> None:
    """Check the delivered schema, then load the table's new files."""
    start_table_load(spark, layer, source_name, source_dir, years).awaitTermination()


def _await_all(queries: list) -> None:
    for q in queries:
        q.awaitTermination()


@with_unsorted_writes
def manifest_load(spark: SparkSession, layer: RawLayer, delivered: dict[str, str]) -> DataFrame:
    """Load the nine raw tables from their delivered folders; the yearly
    tables first for the first years and then whole, and name them in the
    catalog. Returns the row count of each loaded table (lazily, from the tables
    themselves)."""
    # Independent tables load concurrently; the yearly tables take their first
    # years before the whole table (the shared checkpoint skips loaded files).
    _await_all([start_table_load(spark, layer, name, delivered[name],
                                 FIRST_YEARS if name in YEARLY_TABLES else None)
                for name in RAW_LAYOUT])
    _await_all([start_table_load(spark, layer, name, delivered[name]) for name in YEARLY_TABLES])
    register_raw_tables(spark, loaded_tables(layer))
    counts = [layer.read(spark, name).agg(F.lit(name).alias("table_name"),
                                          F.count(F.lit(1)).alias("row_count"))
              for name in RAW_LAYOUT]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


@with_unsorted_writes
def year_partition_load(spark: SparkSession, layer: RawLayer, delivered: dict[str, str],
                        years: list[int] | None = None) -> DataFrame:
    """Load only the chosen yearly folders of the two order tables and report
    the loaded rows per table and year."""
    years = years or FIRST_YEARS
    _await_all([start_table_load(spark, layer, name, delivered[name], years)
                for name in YEARLY_TABLES])
    parts = []
    for name in YEARLY_TABLES:
        parts.append(layer.read(spark, name).where(F.col("year").isin(years))
                     .groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "year", "row_count"))
    return parts[0].unionByName(parts[1])


def load_new_files(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                   source_name: str = "order_detail", max_files_per_trigger: int | None = None,
                   stop_after_batches: int | None = None) -> None:
    """Append the files that arrived in ``source_dir`` since the last run."""
    load_files_once(spark, source_dir, expected_struct(source_name), table_path, checkpoint,
                    max_files_per_trigger=max_files_per_trigger,
                    stop_after_batches=stop_after_batches)


def loaded_tables(layer: RawLayer) -> dict[str, tuple[str, str, str]]:
    """source name -> (raw schema, table, folder) of every loaded table."""
    return {name: (*RAW_LAYOUT[name], layer.table_path(name)) for name in RAW_LAYOUT}


def register_raw_tables(spark: SparkSession, tables: dict[str, tuple[str, str, str]]) -> None:
    """Name loaded raw tables in their layer: ``source -> (schema, table,
    folder)``. Each name is a view over the folder, so readers see exactly
    the committed output of the loads."""
    for schema, table, folder in tables.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table} AS SELECT * FROM parquet.`{folder}`")
