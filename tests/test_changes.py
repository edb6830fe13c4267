"""Keyed changes and upserts: properties and hand-computed cases."""

import datetime as dt
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galley.functions.stamps import batch_stamps, stamp
from galley.operators.changes import apply_changes, keyed_changes
from galley.operators.maintain import known_size, released
from galley.session import scoped_conf
from tests.helpers import diff_rows, spark_rows

SCHEMA = "k bigint, a string, b int"

snapshots = st.dictionaries(st.integers(0, 12),
                            st.tuples(st.sampled_from([None, "x", "y"]),
                                      st.one_of(st.none(), st.integers(-2, 2))),
                            max_size=10)


@settings(max_examples=10, deadline=None)
@given(old=snapshots, new=snapshots)
def test_applying_changes_to_old_gives_new(spark, old, new):
    o = spark.createDataFrame([(k, *v) for k, v in old.items()], SCHEMA)
    n = spark.createDataFrame([(k, *v) for k, v in new.items()], SCHEMA)
    changes = keyed_changes(o, n, ["k"]).persist()
    rebuilt = apply_changes(o, changes, ["k"])
    assert diff_rows(spark_rows(rebuilt), [(k, *v) for k, v in new.items()]) == ""
    again = apply_changes(rebuilt, changes, ["k"])
    assert diff_rows(spark_rows(again), [(k, *v) for k, v in new.items()]) == ""
    # Net changes: equal rows give nothing, updates come as flagged pairs.
    rows = changes.collect()
    same = {k for k in old.keys() & new.keys() if old[k] == new[k]}
    assert not any(r.k in same for r in rows)
    for r in rows:
        both = r.k in old and r.k in new
        assert r._change_is_update == both
    changes.unpersist()


def test_compare_columns_limit_what_counts_as_a_change(spark):
    o = spark.createDataFrame([(1, "x", 1), (2, "y", 1)], SCHEMA)
    n = spark.createDataFrame([(1, "x", 2), (2, "z", 1)], SCHEMA)
    rows = keyed_changes(o, n, ["k"], compare=["a"]).collect()
    assert sorted((r.k, r._change_action) for r in rows) == [(2, "DELETE"), (2, "INSERT")]


def test_stamps_do_not_depend_on_the_time_zone(spark, monkeypatch):
    as_of = dt.datetime(2023, 1, 5, 8, 9, 10)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = spark.range(1).select(stamp(as_of).alias("at"), batch_stamps(as_of)["P_TIME"].alias("time")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert (row["at"], row["time"]) == (as_of, "08:09:10")


def test_few_replaced_rows_do_not_move_the_table(spark):
    table = spark.range(100).selectExpr("id k", "'x' a", "1 b")
    changes = keyed_changes(table.where("k < 2"), table.where("k < 2").withColumn("b", F.lit(2)), ["k"])
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), released() as cached:
        old = known_size(changes.where("_change_action = 'DELETE'").select("k"), cached)
        new = apply_changes(table, changes, ["k"], old)
        assert "BroadcastHashJoin" in new._jdf.queryExecution().executedPlan().toString()
        assert (new.count(), new.where("b = 2").count()) == (100, 2)
