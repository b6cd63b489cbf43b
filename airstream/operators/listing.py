"""Topic sizes from end-offset listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstream.functions.timecols import seconds_between, time_bucket
from airstream.operators.sequences import with_previous

# Listing runs of a topic are windowed per day of listing time (see sequences).
RUN_BUCKET_SECONDS = 86_400


def topic_sizes(valid: DataFrame) -> DataFrame:
    """Per run and topic: distinct partitions and the sum of their end offsets.

    A partition listed twice in a run counts once, with its largest end offset.
    """
    per_part = valid.groupBy("snapshot_id", "topic", "partition").agg(
        F.max("end_offset").alias("end_offset"), F.min("listed_at").alias("listed_at"))
    return per_part.groupBy("snapshot_id", "topic").agg(
        F.min("listed_at").alias("listed_at"),
        F.count(F.lit(1)).alias("partitions"),
        F.sum("end_offset").cast("long").alias("messages"))


def topic_growth(sizes: DataFrame) -> DataFrame:
    """Messages added to each topic since its previous run, and the hourly rate."""
    prev = with_previous(sizes, ["topic"], ["listed_at", "snapshot_id"],
                         time_bucket("listed_at", RUN_BUCKET_SECONDS), ["messages", "listed_at"])
    hours = seconds_between("listed_at", "prev_listed_at") / F.lit(3600.0)
    added = F.col("messages") - F.col("prev_messages")
    return prev.select("topic", "snapshot_id", "listed_at", "messages", added.alias("added"),
                       F.when(hours != 0, added / hours).alias("per_hour"))


def listed_vs_log(valid: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """Per partition of a topic in the log: log end, latest listed end and how far the listing lags."""
    log_end = (log.where(F.col("topic") == F.lit(topic)).groupBy("partition")
               .agg((F.max("offset") + 1).alias("log_end")))
    latest = (valid.where(F.col("topic") == F.lit(topic)).groupBy("partition")
              .agg(F.max(F.struct("listed_at", "snapshot_id", "end_offset")).alias("l")))
    j = log_end.join(latest, "partition", "left")
    return j.select("partition", "log_end", F.col("l.listed_at").alias("listed_at"),
                    F.col("l.end_offset").alias("listed_end"),
                    (F.col("log_end") - F.col("l.end_offset")).alias("behind"))
