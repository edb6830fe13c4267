"""The harmonized user view and user reports.

The two user extracts share their twelve columns in the same order. They are
combined by position and exact duplicate rows (null equal to null) are kept
once *before* any projection, so two users that differ only in ``id`` both
stay even though ``id`` is not published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.functions.money import salary_fixed_rate, salary_rounded_rate, to_whole_number
from galley.functions.stamps import batch_stamps
from galley.operators.joins import union_distinct

USER_VIEW_COLUMNS = [
    "FIRST_NAME", "LAST_NAME", "EMAIL", "GENDER", "IP_ADDRESS", "COUNTRY", "BIRTHDATE",
    "SALARY_TL", "TITLE", "COMMENTS", "REGISTRATION_DTTM", "P_DATE", "P_TIME",
]


def distinct_users(user_detail: DataFrame, user_detail_2: DataFrame) -> DataFrame:
    return union_distinct(user_detail, user_detail_2)


def union_user_detail(user_detail: DataFrame, user_detail_2: DataFrame,
                      as_of: dt.datetime | None = None) -> DataFrame:
    users = distinct_users(user_detail, user_detail_2)
    stamps = batch_stamps(as_of)
    return users.select(
        F.col("first_name").alias("FIRST_NAME"), F.col("last_name").alias("LAST_NAME"),
        F.col("email").alias("EMAIL"), F.col("gender").alias("GENDER"),
        F.col("ip_address").alias("IP_ADDRESS"), F.col("country").alias("COUNTRY"),
        F.col("birthdate").alias("BIRTHDATE"),
        salary_fixed_rate("salary").alias("SALARY_TL"),
        F.col("title").alias("TITLE"), F.col("comments").alias("COMMENTS"),
        F.col("registration_dttm").alias("REGISTRATION_DTTM"),
        stamps["P_DATE"].alias("P_DATE"), stamps["P_TIME"].alias("P_TIME"))


def salary_rounded(user_detail: DataFrame) -> DataFrame:
    """Salary at the handler's rate, rounded to cents as Python would."""
    users = user_detail.select("id", "salary").distinct()
    return (users.withColumn("salary_try", salary_rounded_rate("salary"))
                 .withColumn("salary_try_int", to_whole_number("salary_try")))


def user_email_domains(user_detail: DataFrame, user_detail_2: DataFrame) -> DataFrame:
    email = F.trim("email")
    users = (distinct_users(user_detail, user_detail_2)
             .where((email != "") & email.contains("@"))
             .select(F.lower(email).alias("_email"),
                     F.lower(F.trim(F.substring_index(email, "@", -1))).alias("domain")))
    return (users.groupBy("domain")
                 .agg(F.countDistinct("_email").alias("emails"),
                      F.count(F.lit(1)).alias("row_count")))


def user_salary_by_country(user_detail: DataFrame, user_detail_2: DataFrame) -> DataFrame:
    users = distinct_users(user_detail, user_detail_2).withColumn(
        "_salary_tl", salary_fixed_rate("salary"))
    return (users.groupBy("country")
                 .agg(F.count(F.lit(1)).alias("users"),
                      F.count("salary").alias("salaried"),
                      F.avg(F.col("_salary_tl").cast("double")).alias("avg_salary_tl"),
                      F.max("_salary_tl").alias("max_salary_tl")))


# Data-quality checks of a user extract, in report order.
USER_CHECKS = ["empty_email", "bad_email", "ipv6", "empty_birthdate", "bad_birthdate",
               "null_salary", "repeated"]
# A usable address: one '@', text before it, a dot inside the domain, no blanks.
VALID_EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# Birthdates are written month/day/year without padding requirements.
BIRTHDATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _user_checks(df: DataFrame, table_name: str) -> DataFrame:
    email_empty = F.col("email").isNull() | (F.trim("email") == "")
    bad_email = ~email_empty & ~F.col("email").rlike(VALID_EMAIL_PATTERN)
    birth_empty = F.col("birthdate").isNull() | (F.col("birthdate") == "")
    valid_birth = (F.col("birthdate").rlike(BIRTHDATE_PATTERN)
                   & F.try_to_date(F.col("birthdate"), "M/d/yyyy").isNotNull())
    bad_birth = ~birth_empty & ~valid_birth
    # One pass: per distinct row, its multiplicity and its check flags.
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    counts = grouped.agg(
        F.sum(F.when(email_empty, n).otherwise(0)).alias("empty_email"),
        F.sum(F.when(bad_email, n).otherwise(0)).alias("bad_email"),
        F.sum(F.when(F.col("ip_address").contains(":"), n).otherwise(0)).alias("ipv6"),
        F.sum(F.when(birth_empty, n).otherwise(0)).alias("empty_birthdate"),
        F.sum(F.when(bad_birth, n).otherwise(0)).alias("bad_birthdate"),
        F.sum(F.when(F.col("salary").isNull(), n).otherwise(0)).alias("null_salary"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated"))
    stacked = ", ".join(f"'{c}', coalesce(CAST({c} AS BIGINT), 0)" for c in USER_CHECKS)
    return counts.selectExpr(f"'{table_name}' AS table_name",
                             f"stack({len(USER_CHECKS)}, {stacked}) AS (check_name, row_count)")


def user_quality_report(user_detail: DataFrame, user_detail_2: DataFrame) -> DataFrame:
    return _user_checks(user_detail, "user_detail").unionByName(
        _user_checks(user_detail_2, "user_detail_2"))


_U = """WITH u AS (SELECT * FROM user_detail UNION SELECT * FROM user_detail_2)"""


def union_user_view_sql(first: str, second: str, as_of: dt.datetime) -> str:
    """Spark SQL of the published user view over two user tables; the batch
    stamps are frozen when the view is created."""
    stamp = as_of.replace(microsecond=0).isoformat(sep=" ")
    return f"""
SELECT first_name AS FIRST_NAME, last_name AS LAST_NAME, email AS EMAIL, gender AS GENDER,
       ip_address AS IP_ADDRESS, country AS COUNTRY, birthdate AS BIRTHDATE,
       CAST(round(salary) AS BIGINT) * 30 AS SALARY_TL, title AS TITLE, comments AS COMMENTS,
       registration_dttm AS REGISTRATION_DTTM,
       date_format(date_sub(CAST(TIMESTAMP_NTZ '{stamp}' AS DATE), 5), 'yyyy-MM-dd') AS P_DATE,
       date_format(TIMESTAMP_NTZ '{stamp}', 'HH:mm:ss') AS P_TIME
FROM (SELECT * FROM {first} UNION SELECT * FROM {second}) u
"""


UNION_USER_DETAIL_SQL_TEMPLATE = _U + """
SELECT first_name AS FIRST_NAME, last_name AS LAST_NAME, email AS EMAIL, gender AS GENDER,
       ip_address AS IP_ADDRESS, country AS COUNTRY, birthdate AS BIRTHDATE,
       CAST(round(salary) AS BIGINT) * 30 AS SALARY_TL, title AS TITLE, comments AS COMMENTS,
       registration_dttm AS REGISTRATION_DTTM,
       strftime(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 5 DAY, '%Y-%m-%d') AS P_DATE,
       strftime(TIMESTAMP '{as_of}', '%H:%M:%S') AS P_TIME
FROM u
"""

SALARY_ROUNDED_RATE_SQL = """
SELECT id, salary, CAST(printf('%.2f', salary * 28.82) AS DOUBLE) AS salary_try,
       CAST(round(CAST(printf('%.2f', salary * 28.82) AS DOUBLE)) AS BIGINT) AS salary_try_int
FROM (SELECT DISTINCT id, salary FROM user_detail) t
"""

USER_EMAIL_DOMAINS_SQL = _U + """
SELECT lower(trim(split_part(trim(email), '@', -1))) AS domain,
       count(DISTINCT lower(trim(email))) AS emails, count(*) AS row_count
FROM u WHERE trim(email) <> '' AND contains(trim(email), '@') GROUP BY 1
"""

USER_SALARY_BY_COUNTRY_SQL = _U + """
SELECT country, count(*) AS users, count(salary) AS salaried,
       avg(CAST(CAST(round(salary) AS BIGINT) * 30 AS DOUBLE)) AS avg_salary_tl,
       max(CAST(round(salary) AS BIGINT) * 30) AS max_salary_tl
FROM u GROUP BY country
"""

USER_QUALITY_REPORT_SQL = """
WITH t AS (SELECT 'user_detail' AS table_name, * FROM user_detail
           UNION ALL SELECT 'user_detail_2', * FROM user_detail_2),
c AS (SELECT table_name,
  count(*) FILTER (WHERE email IS NULL OR trim(email) = '') AS empty_email,
  count(*) FILTER (WHERE NOT (email IS NULL OR trim(email) = '')
                   AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')) AS bad_email,
  count(*) FILTER (WHERE contains(ip_address, ':')) AS ipv6,
  count(*) FILTER (WHERE birthdate IS NULL OR birthdate = '') AS empty_birthdate,
  count(*) FILTER (WHERE NOT (birthdate IS NULL OR birthdate = '')
                   AND NOT (regexp_full_match(birthdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                            AND try_strptime(birthdate, '%m/%d/%Y') IS NOT NULL)) AS bad_birthdate,
  count(*) FILTER (WHERE salary IS NULL) AS null_salary
  FROM t GROUP BY 1),
r AS (SELECT 'user_detail' AS table_name,
             (SELECT count(*) FROM user_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_detail)) AS repeated
      UNION ALL SELECT 'user_detail_2',
             (SELECT count(*) FROM user_detail_2) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_detail_2)))
SELECT table_name, check_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT c.*, r.repeated FROM c JOIN r USING (table_name))
UNPIVOT (row_count FOR check_name IN (empty_email, bad_email, ipv6, empty_birthdate, bad_birthdate,
                                      null_salary, repeated))
"""
