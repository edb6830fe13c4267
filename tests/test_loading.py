"""Loading delivered files exactly once, and the raw schema check."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from galley.sources import loading
from galley.sources.raw_schemas import RawSchemaError, expected_struct, schema_check_rows
from tests.frames import frame, line


def _yearly_files(spark, path):
    for year in (2019, 2020, 2021, 2022):
        rows = [line(year * 10 + i, 1, 7, "1.00", year=year) for i in range(2)]
        (frame(spark, "order_detail", rows).drop("year").coalesce(1)
         .write.parquet(f"{path}/year={year}"))


def test_years_first_then_whole_loads_each_file_once(spark, scratch):
    _yearly_files(spark, f"{scratch}/src")
    schema = expected_struct("order_detail")
    table, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    loading.load_files_once(spark, f"{scratch}/src", schema, table, ckpt, years=[2019, 2020, 2021])
    assert spark.read.parquet(table).count() == 6
    loading.load_files_once(spark, f"{scratch}/src", schema, table, ckpt)
    assert spark.read.parquet(table).count() == 8
    loading.load_files_once(spark, f"{scratch}/src", schema, table, ckpt)
    loaded = spark.read.parquet(table)
    assert loaded.count() == 8
    assert sorted(r.year for r in loaded.select("year").distinct().collect()) == [2019, 2020, 2021, 2022]


def test_stopped_run_resumes_without_loss_or_duplicates(spark, scratch):
    rows = [line(i, i, 7, "1.00") for i in range(12)]
    src = frame(spark, "order_detail", rows)
    src.repartition(6).write.parquet(f"{scratch}/src")
    table, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    loading.load_new_files(spark, f"{scratch}/src", table, ckpt, max_files_per_trigger=1,
                           stop_after_batches=1)
    loading.load_new_files(spark, f"{scratch}/src", table, ckpt)
    loaded = spark.read.parquet(table)
    assert loaded.count() == 12
    assert loaded.select("order_detail_id").distinct().count() == 12


def test_schema_check_reports_missing_and_unexpected_columns(spark):
    found = expected_struct("menu")
    rows = schema_check_rows("menu", found)
    assert all(r[4] for r in rows)
    bad = frame(spark, "menu", []).drop("menu_type").withColumn("extra", F.lit(1))
    rows = {r[1]: r for r in schema_check_rows("menu", bad.schema)}
    assert rows["menu_type"][3] is None and rows["menu_type"][4] is False
    assert rows["extra"][2] is None and rows["extra"][4] is False
    wrong = frame(spark, "menu", []).withColumn("menu_id", F.col("menu_id").cast("int"))
    assert not {r[1]: r for r in schema_check_rows("menu", wrong.schema)}["menu_id"][4]


def test_load_stops_on_a_bad_schema(spark, scratch):
    layer = loading.RawLayer(f"{scratch}/wh")
    bad = frame(spark, "menu", []).drop("menu_type")
    bad.write.parquet(f"{scratch}/menu")
    with pytest.raises(RawSchemaError):
        loading.load_table(spark, layer, "menu", f"{scratch}/menu")


def test_loaded_order_tables_are_partitioned_by_delivery_year(spark, scratch):
    _yearly_files(spark, f"{scratch}/src")
    table = f"{scratch}/raw"
    loading.load_files_once(spark, f"{scratch}/src", expected_struct("order_detail"), table,
                            f"{scratch}/ckpt")
    one_year = spark.read.parquet(table).where(F.col("year") == 2020)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln][0]
    assert "year" in scan.split("PartitionFilters:")[1].split("]")[0]
    assert one_year.count() == 2


def test_files_much_older_than_the_newest_are_loaded(spark, scratch):
    _yearly_files(spark, f"{scratch}/src")
    month_ago = time.time() - 30 * 86400
    for file in glob.glob(f"{scratch}/src/year=2022/*.parquet"):
        os.utime(file, (month_ago, month_ago))
    schema = expected_struct("order_detail")
    for years in ([2019, 2020, 2021], None):
        loading.load_files_once(spark, f"{scratch}/src", schema, f"{scratch}/raw", f"{scratch}/ckpt", years=years)
    assert spark.read.parquet(f"{scratch}/raw").count() == 8
