"""Per-location (station) sequences of readings.

Readings of a location are ordered by envelope time, then partition, then
offset.  The windows run per location and hour (see ``sequences``), so the
busiest station is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstream.functions.timecols import seconds_between, time_bucket, utc_day
from airstream.operators.sequences import with_previous, with_running_max

LOCATION = ["lat", "lon"]
ORDER = ["ts", "partition", "offset"]
BUCKET_SECONDS = 3600


def _bucket():
    return time_bucket("ts", BUCKET_SECONDS)


def level_changes(readings: DataFrame) -> DataFrame:
    """Each located reading with the change of each level since the location's previous reading."""
    r = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select(*LOCATION, *ORDER, "mq7", "mq135")
    p = with_previous(r, LOCATION, ORDER, _bucket(), ["mq7", "mq135"])
    return p.select("partition", "offset", "lat", "lon",
                    (F.col("mq7") - F.col("prev_mq7")).alias("change_mq7"),
                    (F.col("mq135") - F.col("prev_mq135")).alias("change_mq135"))


def silences(readings: DataFrame, hours: float = 6.0) -> DataFrame:
    """Pairs of consecutive readings of a location more than ``hours`` apart."""
    r = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*LOCATION, *ORDER)
    p = with_previous(r, LOCATION, ORDER, _bucket(), ["ts"])
    gap = seconds_between("ts", "prev_ts") / F.lit(3600.0)
    return (p.where(F.col("prev_ts").isNotNull() & (gap > F.lit(hours)))
            .select("lat", "lon", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.alias("gap_hours")))


def sessions(readings: DataFrame, hours: float = 6.0) -> DataFrame:
    """Periods of activity per location: readings no more than ``hours`` apart belong together.

    Columns: lat, lon, session_start, session_end, readings, dangerous.
    Readings of one hour are merged first, so that a busy station weighs as much as any other.
    """
    located = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    width = min(BUCKET_SECONDS, int(hours * 3600)) or 1
    return joined_sessions(
        located.groupBy(*LOCATION, time_bucket("ts", width).alias("bucket"))
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("readings"),
             F.count(F.when(F.col("dangerous"), 1)).alias("dangerous")).drop("bucket"), hours)


def joined_sessions(parts: DataFrame, hours: float = 6.0) -> DataFrame:
    """Sessions, or parts of them, joined where no more than ``hours`` lie between them."""
    before = Window.partitionBy(*LOCATION).orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    gap = seconds_between("session_start", F.max("session_end").over(before)) > F.lit(3600.0 * hours)
    numbered = parts.withColumn("new", F.coalesce(gap, F.lit(False)).cast("int"))
    so_far = Window.partitionBy(*LOCATION).orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, 0)
    return (numbered.withColumn("number", F.sum("new").over(so_far)).groupBy(*LOCATION, "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("readings").alias("readings"), F.sum("dangerous").alias("dangerous")).drop("number"))


def dangerous_runs(readings: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive dangerous readings of a location, at least ``min_length`` long.

    A run starts at a dangerous reading whose predecessor is not dangerous (or
    absent); every dangerous reading belongs to the latest start at or before
    it, found with a running maximum over the location's sequence.
    """
    r = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select(*LOCATION, *ORDER, "dangerous")
    p = with_previous(r, LOCATION, ORDER, _bucket(), ["dangerous"])
    starts = p.withColumn("__start", F.when(
        F.col("dangerous") & ~F.coalesce(F.col("prev_dangerous"), F.lit(False)), F.struct(*ORDER)))
    runs = with_running_max(starts, LOCATION, ORDER, _bucket(), "__start", "__run")
    agg = (runs.where(F.col("dangerous")).groupBy(*LOCATION, "__run")
           .agg(F.count(F.lit(1)).alias("length"), F.max("ts").alias("end_ts")))
    return (agg.where(F.col("length") >= min_length)
            .select("lat", "lon", F.col("__run.partition").alias("start_partition"),
                    F.col("__run.offset").alias("start_offset"), F.col("__run.ts").alias("start_ts"),
                    "end_ts", "length"))


def activity_by_city(readings: DataFrame, hours: float = 6.0) -> DataFrame:
    """Per UTC day and claimed city: reporting locations, and those that ended a silence of more than ``hours``."""
    r = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*LOCATION, *ORDER, "nearest_city")
    p = with_previous(r, LOCATION, ORDER, _bucket(), ["ts"])
    ended = F.coalesce(seconds_between("ts", "prev_ts") > F.lit(3600.0 * hours), F.lit(False))
    # One row per location first, so that the busiest station weighs as much as any other.
    each = (p.select(utc_day("ts").alias("day"), "nearest_city", *LOCATION, ended.alias("ended"))
            .groupBy("day", "nearest_city", *LOCATION).agg(F.max("ended").alias("ended")))
    return (each.groupBy("day", "nearest_city")
            .agg(F.count(F.lit(1)).alias("locations"), F.count(F.when(F.col("ended"), 1)).alias("silent"))
            .withColumn("silent_share", F.col("silent") / F.col("locations")))
