"""Sign-in records whose user id arrives as text: the typed log, the
quarantine of ids that are not integers, recent user ids, the running total
and the audit log of view changes.

Input ``user_signins(user_id string, ...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamviews.functions.ints import is_valid_int32, strict_int32
from streamviews.functions.times import as_interval, utc_date
from streamviews.operators.copies import drop_copies
from streamviews.operators.windows import as_of_column, trailing
from streamviews.sources.tables import read_table


def _signins(spark, root):
    return read_table(spark, root, "user_signins")


def typed_rows(signins: DataFrame) -> DataFrame:
    return signins.where(is_valid_int32(F.col("user_id"))).select(
        strict_int32(F.col("user_id")).alias("user_id"), "arrival_timestamp", "arrival_seq"
    )


def quarantined_rows(signins: DataFrame) -> DataFrame:
    return signins.where(~is_valid_int32(F.col("user_id"))).select("user_id", "arrival_timestamp", "arrival_seq")


def typed_user_signins(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ins whose user id reads as a 32-bit integer, typed."""
    return typed_rows(drop_copies(_signins(spark, root)))


_VALID = r"""regexp_matches(user_id, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$')
  AND TRY_CAST(trim(user_id, E' \t\n\x0B\f\r') AS BIGINT) BETWEEN -2147483648 AND 2147483647"""

TYPED_USER_SIGNINS_SQL = f"""
SELECT TRY_CAST(TRY_CAST(trim(user_id, E' \\t\\n\\x0B\\f\\r') AS BIGINT) AS INTEGER) AS user_id,
       arrival_timestamp, arrival_seq
FROM (SELECT DISTINCT * FROM user_signins)
WHERE user_id IS NULL OR ({_VALID})
"""


def user_id_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ins whose user id is not an integer, with the text unchanged."""
    return quarantined_rows(drop_copies(_signins(spark, root)))


USER_ID_QUARANTINE_SQL = f"""
SELECT user_id, arrival_timestamp, arrival_seq FROM (SELECT DISTINCT * FROM user_signins)
WHERE user_id IS NOT NULL AND NOT coalesce({_VALID}, false)
"""


def recent_user_ids(spark: SparkSession, root: str, as_of=None, width="1 minute") -> DataFrame:
    """Typed user ids of sign-ins in the trailing window."""
    s = _signins(spark, root)
    return typed_rows(drop_copies(trailing(s, as_of_column(s, as_of), width)))


def total_signins(spark: SparkSession, root: str) -> DataFrame:
    """Number of sign-in records, valid or not; one row, 0 when empty."""
    return _signins(spark, root).select(F.count_distinct("arrival_seq").alias("count"))


TOTAL_SIGNINS_SQL = "SELECT count(DISTINCT arrival_seq) AS count FROM user_signins"


def audit_rows(signins: DataFrame, width) -> DataFrame:
    """One audit row per change of the two views.

    ``recent_users`` changes when a valid record arrives and when it
    expires ``width`` later; ``total_users`` changes with every record."""
    valid = signins.where(is_valid_int32(F.col("user_id")))
    w = F.lit(as_interval(width))
    recent_in = valid.select(F.lit("recent_users").alias("view_name"), F.col("arrival_timestamp").alias("updated_at"))
    recent_out = valid.select(F.lit("recent_users").alias("view_name"),
                              (F.col("arrival_timestamp") + w).alias("updated_at"))
    total = signins.select(F.lit("total_users").alias("view_name"), F.col("arrival_timestamp").alias("updated_at"))
    return recent_in.unionByName(recent_out).unionByName(total)


def view_update_audit_log(spark: SparkSession, root: str, as_of=None, width="1 minute") -> DataFrame:
    """Audit log rows (view name, change instant) for the recent-users and
    total-users views, expiries included."""
    s = _signins(spark, root)
    until = as_of_column(s, as_of, plus=width if as_of is None else None)
    return audit_rows(drop_copies(s), width).where(F.col("updated_at") <= until)


VIEW_UPDATE_AUDIT_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM user_signins),
v AS (SELECT * FROM d WHERE user_id IS NULL OR coalesce({_VALID}, false))
SELECT 'recent_users' AS view_name, arrival_timestamp AS updated_at FROM v
UNION ALL SELECT 'recent_users', arrival_timestamp + INTERVAL 1 MINUTE FROM v
UNION ALL SELECT 'total_users', arrival_timestamp FROM d
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ins, distinct users and first-time users per UTC day.

    Sign-ins are first counted per user and day, so what is compared per
    user is one row a day, however often that user signs in."""
    rows = typed_user_signins(spark, root).where(F.col("user_id").isNotNull())
    daily = rows.groupBy("user_id", utc_date(F.col("arrival_timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("day").over(Window.partitionBy("user_id"))
    return daily.withColumn("first", first).groupBy("day").agg(
        F.sum("n").alias("signins"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("day") == F.col("first")).alias("new_users"),
    )


DAILY_ACTIVE_USERS_SQL = f"""
WITH u AS (SELECT user_id, CAST(arrival_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({TYPED_USER_SIGNINS_SQL}) WHERE user_id IS NOT NULL)
SELECT day, count(*) AS signins, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM u e WHERE e.user_id = u.user_id AND e.day < u.day)) AS new_users
FROM u GROUP BY day
"""


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen in one week, how many are seen in each later
    week, as a number and as a share.  Weeks start on Monday, UTC.

    Sign-ins shrink to one row per user and week before users are compared."""
    users = typed_rows(_signins(spark, root)).where(F.col("user_id").isNotNull())
    weeks = users.select("user_id", F.trunc(utc_date(F.col("arrival_timestamp")), "week").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    seen = weeks.withColumn("cohort", cohort).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week") == F.col("cohort"), F.col("users"))).over(Window.partitionBy("cohort"))
    return seen.select("cohort", "week", "users", (F.col("users") / size).alias("share"))


USER_RETENTION_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('week', arrival_timestamp AT TIME ZONE 'UTC') AS DATE) AS week
           FROM ({TYPED_USER_SIGNINS_SQL}) WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort FROM u GROUP BY user_id),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT cohort, week, count(*) AS users, count(*) / any_value(size)::DOUBLE AS share
FROM u JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, week
"""
