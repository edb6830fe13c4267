"""One record per person from two user extracts that hold people several times.

Rows belong to the same person if they share the id, an e-mail address, or first
name, last name and birthdate, directly or through other rows. Text is compared
without surrounding white space and regardless of case; empty text never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.functions.matching import comparable
from galley.operators.graph import connected_components


def _links(users: DataFrame) -> DataFrame:
    """Each id beside the smallest id that it shares a key with. A key of many rows
    gives one link per id, not one per pair."""
    names = [comparable(c) for c in ("first_name", "last_name", "birthdate")]
    person = F.when(names[0].isNotNull() & names[1].isNotNull() & names[2].isNotNull(), F.array(*names))
    keys = (users.select("id", F.explode(F.array(F.array(comparable("email")), person)).alias("key"))
            .where(F.col("key").isNotNull() & F.col("key")[0].isNotNull()).distinct())
    first = keys.groupBy("key").agg(F.min("id").alias("dst"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, "key").where("id <> dst").select(F.col("id").alias("src"), "dst").distinct()


def person_ids(user_detail: DataFrame, user_detail_2: DataFrame) -> DataFrame:
    """The ``person_id`` of each ``id`` in either extract: the person's smallest id.
    Rows without an id can't be told apart and belong to nobody."""
    columns = ["id", "email", "first_name", "last_name", "birthdate"]
    users = user_detail.select(columns).union(user_detail_2.select(columns)).where("id IS NOT NULL")
    return connected_components(users.select("id").distinct(), _links(users)).withColumnRenamed("label", "person_id")


def golden_records(user_detail: DataFrame, user_detail_2: DataFrame, persons: DataFrame) -> DataFrame:
    """One complete record per person of ``persons``, as ``person_ids`` finds them.

    Each column has its value, as stored, from the latest registered row where it
    isn't empty. Ties go to the smaller id, then to the first extract."""
    columns = [c for c in user_detail.columns if c != "id"]
    users = user_detail.withColumn("_extract", F.lit(1)).union(
        user_detail_2.select(user_detail.columns).withColumn("_extract", F.lit(2)))

    def latest(name: str):
        text = dict(user_detail.dtypes)[name] == "string"
        filled = (comparable(name) if text else F.col(name)).isNotNull()
        rank = F.struct("registration_dttm", -F.col("id"), -F.col("_extract"), F.col(name).alias("value"))
        return F.max(F.when(filled, rank))["value"].alias(name)

    return (users.join(persons, "id").groupBy("person_id")
            .agg(F.count_distinct("id").alias("ids"), *[latest(c) for c in columns]))
