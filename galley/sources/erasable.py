"""Raw user tables from which people can be erased for good.

Each load adds a folder to a table. An erasure first puts the people's e-mail
addresses on a list, as digests only, and then writes anew the folders that hold
rows of theirs. Every later load leaves out whoever is on the list. All steps are
recorded in a progress log, so a run that stops can be started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.functions.matching import comparable
from galley.sources.loading import RAW_LAYOUT
from galley.sources.raw_schemas import expected_struct, require_raw_schema
from galley.sources.store import ProgressLog, fresh_folder, remove
from galley.sources.tables import ANY_AGE

USER_TABLES = ["user_detail", "user_detail_2"]


def _digest(email: str) -> Column:
    return F.sha2(comparable(email), 256)


class UserTables:
    """The raw user tables below ``warehouse``. One writer at a time."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse.rstrip("/")
        self.log = ProgressLog(spark, f"{self.warehouse}/log")
        self.made: set[str] = set()

    def folders(self, name: str) -> list[str]:
        """The folders that make up a table now."""
        found: list[str] = []
        for r in self.log.records():
            if r["job"] == name:
                found = [f for f in found if f not in r["replaced"]] + [r["path"]]
        return found

    def rows(self, name: str) -> DataFrame:
        schema = expected_struct(name)
        folders = self.folders(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def load(self, name: str, source_dir: str) -> None:
        """Add the files of ``source_dir`` that no earlier load took, without erased people."""
        require_raw_schema(name, self.spark.read.parquet(source_dir).schema)

        def add(rows: DataFrame, batch: int) -> None:
            if self.log.find(name, f"load {batch}", "stored") is None:
                self._store(name, f"load {batch}", self._without_erased(rows), [])

        stream = self.spark.readStream.schema(expected_struct(name)).option("maxFileAge", ANY_AGE).parquet(source_dir)
        (stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{self.warehouse}/checkpoints/{name}")
         .trigger(availableNow=True).start().awaitTermination())
        self.publish(name)

    def erase(self, requests: DataFrame) -> list[str]:
        """Erase everyone whose ``email`` is among the requests, now and in later loads.
        Null and blank requests are ignored.

        Folders with erased rows are removed if this object wrote them. Those of
        earlier runs are only replaced; they are returned, for the deployment to remove."""
        wanted = requests.select(_digest("email").alias("digest")).where("digest IS NOT NULL").distinct()
        path = fresh_folder(self.warehouse, "erased")
        wanted.join(self._erased(), "digest", "left_anti").write.parquet(path)
        # From here on the people are kept out, even if this run stops before the tables are clean.
        self.log.record("erased", path.rpartition("/")[2], "listed", path)
        left = []
        for name in USER_TABLES:
            replaced = self._with_erased(name)
            if replaced:
                rows = self.spark.read.schema(expected_struct(name)).parquet(*replaced)
                self._store(name, f"erasure {path.rpartition('/')[2]}", self._without_erased(rows), replaced)
            self.publish(name)
            for folder in replaced:
                if folder in self.made:
                    remove(self.spark, folder)
                else:
                    left.append(folder)
        return left

    def publish(self, name: str) -> None:
        """Let the table's name in the raw layer show its present folders."""
        if not self.folders(name):
            self._store(name, "empty", self.rows(name), [])
        schema, table = RAW_LAYOUT[name]
        parts = ",".join(folder.rpartition("/")[2] for folder in self.folders(name))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table} AS "
                       f"SELECT * FROM parquet.`{self.warehouse}/{name}/{{{parts}}}`")

    def _erased(self) -> DataFrame:
        paths = [r["path"] for r in self.log.records() if r["job"] == "erased"]
        return (self.spark.read.schema("digest string").parquet(*paths) if paths
                else self.spark.createDataFrame([], "digest string"))

    def _without_erased(self, rows: DataFrame) -> DataFrame:
        # Spark broadcasts the list only while it is small.
        return rows.withColumn("digest", _digest("email")).join(self._erased(), "digest", "left_anti").drop("digest")

    def _with_erased(self, name: str) -> list[str]:
        """The folders of a table that hold rows of erased people."""
        if not self.folders(name):
            return []
        rows = self.rows(name).select(_digest("email").alias("digest"),
                                      F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"))
        found = {r.folder for r in rows.join(self._erased(), "digest", "left_semi").select("folder").distinct().collect()}
        return [folder for folder in self.folders(name) if folder.rpartition("/")[2] in found]

    def _store(self, name: str, batch: str, rows: DataFrame, replaced: list[str]) -> None:
        path = fresh_folder(self.warehouse, name)
        rows.write.parquet(path)
        self.made.add(path)
        self.log.record(name, batch, "stored", path, replaced=replaced)
