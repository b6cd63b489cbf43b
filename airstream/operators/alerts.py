"""Throttled alerts: at most one per city and hour, each standing for the readings that joined it.

Whether a reading raises an alert depends on the alert before it.  The chain is
solved without walking it: every dangerous reading knows the first one an hour
or more after it, and a reading after an hour of silence raises an alert in any
case.  From these sure alerts the others are reached by following the pointers,
whose reach doubles every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstream.functions.timecols import seconds_between, time_bucket
from airstream.operators.sequences import first_at_or_after, with_previous, with_running_max
from airstream.session import written

CITY = ["nearest_city"]
ORDER = ["ts", "partition", "offset"]
BUCKET_SECONDS = 3600


def throttled_alerts(readings: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per alert: nearest_city, ts, partition and offset of the reading that raised it, and readings.

    A city's first dangerous reading raises an alert, and so does each that comes
    ``minutes`` or more after the one that raised the last; the others join the
    last alert.  Readings without a city are left out.
    """
    bucket = time_bucket("ts", BUCKET_SECONDS)
    hot = written(readings.where(F.col("dangerous") & F.col("nearest_city").isNotNull()).select(*CITY, *ORDER), "dangerous")
    silent = F.coalesce(seconds_between("ts", "prev_ts") >= F.lit(60.0 * minutes), F.lit(True))
    before = with_previous(hot, CITY, ORDER, bucket, ["ts"])
    alerts = written(before.where(silent).select(F.struct(*ORDER).alias("here")), "sure_alerts")
    after = first_at_or_after(hot, CITY, ORDER, F.col("ts") + F.make_dt_interval(mins=F.lit(minutes)), BUCKET_SECONDS, "next")
    # Sure alerts need no pointer to them, so a chain ends with its period of activity.
    jumps = written(after.where(F.col("next").isNotNull()).select(F.struct(*ORDER).alias("here"), "next")
                    .join(alerts.withColumnRenamed("here", "next"), "next", "left_anti"), "jumps")
    while True:
        reached = written(jumps.join(alerts, "here", "left_semi").select(F.col("next").alias("here")), "reached_alerts")
        if reached.isEmpty():
            break
        alerts = alerts.unionByName(reached)
        onward = jumps.select(F.col("here").alias("next"), F.col("next").alias("onward"))
        jumps = written(jumps.join(onward, "next").select("here", F.col("onward").alias("next")), "jumps")
    raised = alerts.select("here.partition", "here.offset", F.lit(True).alias("raised"))
    marked = hot.join(raised, ["partition", "offset"], "left").withColumn("alert", F.when(F.col("raised"), F.struct(*ORDER)))
    joined = with_running_max(marked, CITY, ORDER, bucket, "alert", "of")
    return (joined.groupBy(*CITY, "of").agg(F.count(F.lit(1)).alias("readings"))
            .select(*CITY, "of.ts", "of.partition", "of.offset", "readings"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """The alerts as messages (``value``) that name their city."""
    text = F.concat(F.lit("Dangerous emissions detected near "), "nearest_city")
    return alerts.select(F.to_json(F.struct(text.alias("message"), *CITY, "ts", "readings")).alias("value"))
