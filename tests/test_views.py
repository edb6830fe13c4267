"""The harmonized views published over the raw layer equal the DataFrame
plans they mirror."""

import datetime as dt

from galley import jobs
from galley.plans.flattened import pos_flattened
from galley.plans.users import union_user_detail
from tests.helpers import diff_rows, spark_rows


def test_published_jobs_leave_their_views_in_the_catalog(spark, data_root):
    root = f"{data_root}/odd"
    as_of = dt.datetime(2024, 3, 3, 8, 9, 10)
    rows = spark_rows(jobs.published_pos_flattened(spark, root))
    assert diff_rows(spark_rows(spark.table("harmonized.POS_FLATTENED_V")), rows) == ""
    rows = spark_rows(jobs.published_union_user_detail(spark, root, as_of))
    assert diff_rows(spark_rows(spark.table("harmonized.UNION_USER_DETAIL")), rows) == ""
