"""Product quality checks: recent checks, good/bad counts per time bucket,
running counts per verdict and their change feeds, latest verdict per product.

Input ``product_checks(product_id, ok, ...)``; ``ok`` is true (good), false
(bad) or NULL (no verdict).  Arrival time is the only time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.functions.times import floor_to_width
from streamviews.operators.copies import drop_copies
from streamviews.operators.feeds import null_if_zero, running_counts
from streamviews.operators.scans import CHUNK_ROWS, running
from streamviews.operators.windows import as_of_column, trailing
from streamviews.sources.tables import read_table

COLUMNS = ["product_id", "ok", "arrival_timestamp", "arrival_seq"]


def _checks(spark, root):
    return read_table(spark, root, "product_checks").select(*COLUMNS)


def recent_products(spark: SparkSession, root: str, as_of=None, width="10 seconds") -> DataFrame:
    """Checks that arrived in the trailing window ending at ``as_of``."""
    ch = _checks(spark, root)
    return drop_copies(trailing(ch, as_of_column(ch, as_of), width))


RECENT_PRODUCTS_SQL = """
SELECT DISTINCT product_id, ok, arrival_timestamp, arrival_seq FROM product_checks
WHERE arrival_timestamp > (SELECT max(arrival_timestamp) FROM product_checks) - INTERVAL 10 SECOND
"""


def quality_buckets(live: DataFrame, bucket) -> DataFrame:
    """Good and bad counts per fixed bucket of arrival time; a NULL verdict
    counts in neither but still makes its bucket exist."""
    return live.groupBy(floor_to_width(F.col("arrival_timestamp"), bucket).alias("bucket_start")).agg(
        F.count_if(F.col("ok")).alias("oks"), F.count_if(~F.col("ok")).alias("noks")
    )


def product_quality_buckets(spark: SparkSession, root: str, as_of=None, width="10 seconds",
                            bucket="5 seconds") -> DataFrame:
    """Good/bad counts per bucket within a trailing window of arrivals; the
    oldest bucket may be only partly inside the window."""
    ch = _checks(spark, root)
    live = drop_copies(trailing(ch, as_of_column(ch, as_of), width).select("ok", "arrival_timestamp", "arrival_seq"))
    return quality_buckets(live, bucket)


PRODUCT_QUALITY_BUCKETS_SQL = """
SELECT make_timestamp((epoch_us(arrival_timestamp) // 5000000) * 5000000) AT TIME ZONE 'UTC' AS bucket_start,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS oks, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS noks
FROM (SELECT DISTINCT * FROM product_checks
      WHERE arrival_timestamp > (SELECT max(arrival_timestamp) FROM product_checks) - INTERVAL 10 SECOND)
GROUP BY 1
"""


def product_quality_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly checks, good, bad and unknown counts over all history."""
    ch = drop_copies(_checks(spark, root).select("ok", "arrival_timestamp", "arrival_seq"))
    return ch.groupBy(floor_to_width(F.col("arrival_timestamp"), dt.timedelta(hours=1)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("ok")).alias("oks"),
        F.count_if(~F.col("ok")).alias("noks"),
        F.count_if(F.col("ok").isNull()).alias("unknown"),
    )


PRODUCT_QUALITY_BY_HOUR_SQL = """
SELECT date_trunc('hour', arrival_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS checks, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS oks,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS noks,
       CAST(count(*) FILTER (WHERE ok IS NULL) AS BIGINT) AS unknown
FROM (SELECT DISTINCT * FROM product_checks) GROUP BY 1
"""


def product_counts_by_ok(spark: SparkSession, root: str) -> DataFrame:
    """Running total of checks per verdict (true, false, NULL)."""
    ch = drop_copies(_checks(spark, root).select("ok", "arrival_seq"))
    return ch.groupBy("ok").agg(F.count(F.lit(1)).alias("count"))


PRODUCT_COUNTS_BY_OK_SQL = "SELECT ok, count(*) AS count FROM (SELECT DISTINCT * FROM product_checks) GROUP BY ok"


def product_count_deltas_per_event(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per-event change feed of the per-verdict running count.

    With only three verdicts each group is hot; the chunked running count
    keeps every task to one verdict's arrivals within one chunk of time."""
    raw = _checks(spark, root).select("ok", "arrival_timestamp", "arrival_seq")
    fed = running_counts(drop_copies(raw), ["ok"], ["arrival_timestamp", "arrival_seq"], "new_count",
                         chunk_rows=chunk_rows, raw=raw)
    return fed.select(
        "ok",
        null_if_zero(F.col("new_count") - 1).alias("old_count"),
        "new_count",
        F.lit(1).cast("long").alias("diff"),
        F.col("arrival_seq").alias("seq"),
    )


PRODUCT_COUNT_DELTAS_PER_EVENT_SQL = """
SELECT ok, NULLIF(n - 1, 0) AS old_count, n AS new_count, CAST(1 AS BIGINT) AS diff, arrival_seq AS seq
FROM (SELECT ok, arrival_seq,
             count(*) OVER (PARTITION BY ok ORDER BY arrival_timestamp, arrival_seq) AS n
      FROM (SELECT DISTINCT * FROM product_checks))
"""


def product_count_deltas_per_batch(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Change feed with one change per verdict and arrival batch (records
    sharing one ``arrival_timestamp``)."""
    raw = _checks(spark, root).select("ok", "arrival_timestamp", "arrival_seq")
    per_batch = drop_copies(raw).groupBy("ok", F.col("arrival_timestamp").alias("batch_timestamp")).agg(
        F.count(F.lit(1)).alias("diff")
    )
    fed = running(per_batch, ["ok"], ["batch_timestamp"], F.col("diff"), "new_count", how="sum",
                  inclusive=True, chunk_rows=chunk_rows, size_from=(raw, 1))
    return fed.select(
        "ok", "batch_timestamp",
        null_if_zero(F.col("new_count") - F.col("diff")).alias("old_count"),
        F.col("new_count").cast("long").alias("new_count"), "diff",
    )


PRODUCT_COUNT_DELTAS_PER_BATCH_SQL = """
SELECT ok, batch_timestamp, CAST(NULLIF(n - diff, 0) AS BIGINT) AS old_count, CAST(n AS BIGINT) AS new_count, diff
FROM (SELECT ok, batch_timestamp, diff, sum(diff) OVER (PARTITION BY ok ORDER BY batch_timestamp) AS n
      FROM (SELECT ok, arrival_timestamp AS batch_timestamp, count(*) AS diff
            FROM (SELECT DISTINCT * FROM product_checks) GROUP BY ALL))
"""


def latest_product_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Latest verdict per product id with its check time and the number of checks."""
    ch = drop_copies(_checks(spark, root))
    last = F.max(F.struct("arrival_timestamp", "arrival_seq", "ok")).alias("last")
    return ch.groupBy("product_id").agg(last, F.count(F.lit(1)).alias("checks")).select(
        "product_id", F.col("last.ok").alias("ok"), F.col("last.arrival_timestamp").alias("last_checked"), "checks"
    )


LATEST_PRODUCT_VERDICT_SQL = """
SELECT product_id, arg_max_null(ok, (arrival_timestamp, arrival_seq)) AS ok,
       max(arrival_timestamp) AS last_checked, count(*) AS checks
FROM (SELECT DISTINCT * FROM product_checks) GROUP BY product_id
"""


def product_first_pass_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: all checks, first checks of a product id (its check
    first in arrival order), how many of those were good, rechecks, and the
    first-pass yield = good first checks / first checks (NULL in an hour
    with rechecks only).  Rechecks are kept apart so rework does not hide
    first-time quality.

    The first check per product is a grouped minimum (map-side partial, so
    a hot serial costs no more than any other); hours come from one union
    and one grouped sum instead of a join."""
    ch = drop_copies(_checks(spark, root))
    hour = dt.timedelta(hours=1)
    first = ch.groupBy("product_id").agg(F.min(F.struct("arrival_timestamp", "arrival_seq", "ok")).alias("f"))
    firsts = first.select(
        floor_to_width(F.col("f.arrival_timestamp"), hour).alias("hour_start"),
        F.lit(0).alias("c"), F.lit(1).alias("n1"), F.when(F.col("f.ok"), 1).otherwise(0).alias("p"),
    )
    checks = ch.select(floor_to_width(F.col("arrival_timestamp"), hour).alias("hour_start"),
                       F.lit(1).alias("c"), F.lit(0).alias("n1"), F.lit(0).alias("p"))
    per_hour = checks.unionByName(firsts).groupBy("hour_start").agg(
        F.sum("c").cast("long").alias("checks"), F.sum("n1").cast("long").alias("first_checks"),
        F.sum("p").cast("long").alias("first_pass"),
    )
    return per_hour.select(
        "hour_start", "checks", "first_checks", "first_pass",
        (F.col("checks") - F.col("first_checks")).alias("rechecks"),
        F.when(F.col("first_checks") > 0, F.col("first_pass") / F.col("first_checks")).alias("first_pass_yield"),
    )


PRODUCT_FIRST_PASS_YIELD_SQL = """
WITH d AS (SELECT DISTINCT * FROM product_checks),
f AS (SELECT product_id, arg_min_null(ok, (arrival_timestamp, arrival_seq)) AS ok, min(arrival_timestamp) AS first_at
      FROM d GROUP BY product_id),
c AS (SELECT date_trunc('hour', arrival_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS h, count(*) AS n
      FROM d GROUP BY 1),
g AS (SELECT date_trunc('hour', first_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS h, count(*) AS firsts,
             count(*) FILTER (WHERE ok) AS pass
      FROM f GROUP BY 1)
SELECT c.h AS hour_start, c.n AS checks, CAST(coalesce(g.firsts, 0) AS BIGINT) AS first_checks,
       CAST(coalesce(g.pass, 0) AS BIGINT) AS first_pass, CAST(c.n - coalesce(g.firsts, 0) AS BIGINT) AS rechecks,
       CASE WHEN coalesce(g.firsts, 0) = 0 THEN NULL ELSE g.pass / g.firsts END AS first_pass_yield
FROM c LEFT JOIN g ON c.h = g.h
"""
