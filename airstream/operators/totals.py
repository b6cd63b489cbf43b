"""Daily totals as they were known on each day, late messages included from the day they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.functions.timecols import utc_day
from airstream.operators.offsets import OFFSET_BLOCK
from airstream.operators.sequences import with_running_max
from airstream.session import written
from airstream.sources.versions import publish_version, read_version

TOTALS = ["messages", "dangerous", "late"]


def daily_arrivals(readings: DataFrame) -> DataFrame:
    """Per arrival day and day of the envelope time: messages, dangerous ones, and those that arrived after their day.

    A reading arrived on the day of the greatest time seen in its partition up to its offset.
    """
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    seen = with_running_max(readings.select("partition", "offset", "ts", "dangerous"), ["partition"], ["offset"], block, "ts", "latest")
    return (seen.groupBy(utc_day("latest").alias("arrival"), utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("dangerous"), 1)).alias("dangerous"))
            .withColumn("late", F.when(F.col("arrival") > F.col("day"), F.col("messages")).otherwise(F.lit(0)).cast("long")))


def publish_daily_totals(readings: DataFrame, path: str) -> list[str]:
    """Publish one version of the daily totals after each arrival day, in order; returns the versions' labels.

    Versions published earlier stay as they are.
    """
    arrivals = written(daily_arrivals(readings), "daily_arrivals")
    labels = []
    for arrival, in arrivals.select("arrival").distinct().orderBy("arrival").collect():
        so_far = arrivals.where(F.col("arrival") <= F.lit(arrival)).groupBy("day").agg(*[F.sum(c).alias(c) for c in TOTALS])
        publish_version(so_far.coalesce(1), path, str(arrival))
        labels.append(str(arrival))
    return labels


def all_versions(spark: SparkSession, path: str, labels: list[str]) -> DataFrame:
    """The published versions together, with their label as the date ``version``."""
    together = spark.createDataFrame([], "version date, day date, messages long, dangerous long, late long")
    for label in labels:
        together = together.unionByName(read_version(spark, path, label).withColumn("version", F.lit(label).cast("date")))
    return together
