"""Forecast of which machines will report that they need maintenance.

A machine's reports are taken as a rate: what is usual at that hour of the
day, times how much more or less than others the machine reports.  Both are
grouped counts, kept as two small tables that later hours are scored with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamviews.functions.times import MICROS_PER_DAY
from streamviews.operators.windows import greatest_micros, instant
from streamviews.sources.tables import read_table
from streamviews.sources.workdir import new_run_dir

MICROS_PER_HOUR = 3_600_000_000
NEEDED = "MAINTENANCE_NEEDED"
# Reports that the average machine is taken to have had before its own count.
PRIOR_REPORTS = 2.0

MACHINES = "machine_name string, factor double"
HOURS = "hour_of_day long, rate double"


def _hour_of_day(hour: Column) -> Column:
    return F.pmod(hour, F.lit(24))


def hourly_reports(events: DataFrame, status: str = NEEDED) -> DataFrame:
    """One row per machine and hour (counted from the epoch) with a record:
    whether one of them has the status."""
    hour = F.floor(F.unix_micros("arrival_timestamp") / F.lit(MICROS_PER_HOUR))
    reported = F.coalesce(F.bool_or(F.col("status") == status), F.lit(False))
    return events.groupBy("machine_name", hour.alias("hour")).agg(reported.alias("reported"))


class ReportRates:
    """The learned rates, stored in a folder: ``hours`` has the usual number
    of reports of a machine in each hour of the day, ``machines`` the factor
    of each machine known."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def learn(self, hourly: DataFrame, until: int) -> None:
        """Learn from hours before ``until``.  A machine counts from its
        first record on, in hours without records too.  One with few hours
        stays near the average."""
        machines = hourly.groupBy("machine_name").agg(
            F.count_if("reported").alias("reports"), (F.lit(until) - F.min("hour")).alias("hours"))
        reports, hours = machines.agg(F.sum("reports"), F.sum("hours")).first()
        usual = ((reports or 0) + 0.5) / ((hours or 0) + 1)
        factor = (F.col("reports") + PRIOR_REPORTS) / (F.col("hours") * usual + PRIOR_REPORTS)
        machines.select("machine_name", factor.alias("factor")).write.parquet(os.path.join(self.folder, "machines"))
        by_hour = hourly.where("reported").groupBy(_hour_of_day(F.col("hour")).alias("hour_of_day")).agg(F.count("*").alias("n"))
        rate = (F.coalesce("n", F.lit(0)) + 24 * usual) / F.lit((hours or 0) / 24 + 24)
        day = self.spark.range(24).select(F.col("id").alias("hour_of_day"))
        day.join(by_hour, "hour_of_day", "left").select("hour_of_day", rate.alias("rate")).coalesce(1).write.parquet(
            os.path.join(self.folder, "hours"))

    def score(self, rows: DataFrame, hour: Column) -> DataFrame:
        """``rows`` with the probability that their machine reports in
        ``hour``; a machine not known is taken for an average one."""
        machines = self.spark.read.schema(MACHINES).parquet(os.path.join(self.folder, "machines"))
        hours = self.spark.read.schema(HOURS).parquet(os.path.join(self.folder, "hours"))
        known = machines.select(F.col("machine_name").alias("__machine"), "factor")
        expected = F.col("rate") * F.coalesce("factor", F.lit(1.0))
        return (
            rows.withColumn("hour_of_day", _hour_of_day(hour))
            .join(F.broadcast(hours), "hour_of_day")
            .join(known, F.col("machine_name").eqNullSafe(F.col("__machine")), "left")
            .withColumn("probability", 1 - F.exp(-expected))
            .drop("hour_of_day", "rate", "factor", "__machine")
        )


def maintenance_forecast(spark: SparkSession, root: str, days: int = 6) -> DataFrame:
    """For each machine active in an hour, whether it reports in the next
    hour that it needs maintenance, and how probable that was.

    Covers the last arrival date and ``days`` before it, without the last
    hour, whose next one is not known.  The rates are learned from what
    arrived before."""
    events = read_table(spark, root, "status_events")
    last = greatest_micros(events)
    if last is None:
        return spark.createDataFrame([], "machine string, hour timestamp, needed boolean, probability double")
    start = (last // MICROS_PER_DAY - days) * MICROS_PER_DAY
    rates = ReportRates(spark, new_run_dir(spark, "maintenance_rates"))
    rates.learn(hourly_reports(events.where(F.col("arrival_timestamp") < instant(start))), start // MICROS_PER_HOUR)

    hourly = hourly_reports(events.where(F.col("arrival_timestamp") >= instant(start)))
    following = F.lead(F.struct("hour", "reported")).over(Window.partitionBy("machine_name").orderBy("hour"))
    needed = (F.col("next.hour") == F.col("hour") + 1) & F.col("next.reported")
    rows = hourly.withColumn("next", following).where(F.col("hour") < last // MICROS_PER_HOUR)
    return rates.score(rows, F.col("hour") + 1).select(
        F.col("machine_name").alias("machine"), F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"),
        F.coalesce(needed, F.lit(False)).alias("needed"), "probability",
    )
