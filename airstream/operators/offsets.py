"""Partition and offset bookkeeping of the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstream.functions.timecols import seconds_between, utc_day
from airstream.operators.sequences import with_previous, with_prior_max

TPO = ["topic", "partition", "offset"]

# Offsets are windowed in blocks of this many positions (see sequences).
OFFSET_BLOCK = 1 << 20


def partition_summary(log: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, range, end offset, missing, time range.

    Copies are first merged per record (a partial aggregate), then records
    are summarised per partition.
    """
    per_record = log.groupBy(*TPO).agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    s = per_record.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))
    s = s.withColumn("end_offset", F.col("max_offset") + 1)
    s = s.withColumn("missing", F.col("end_offset") - F.col("min_offset") - F.col("records"))
    return s.select("topic", "partition", "rows", "records", "min_offset", "max_offset",
                    "end_offset", "missing", "first_ts", "last_ts")


def offset_gaps(log: DataFrame) -> DataFrame:
    """Every run of missing offsets between consecutive seen offsets of a partition.

    Copies of a record sit next to each other in offset order and never form
    a gap, so no separate de-duplication is needed.
    """
    rows = log.select("topic", "partition", "offset")
    prev = with_previous(rows, ["topic", "partition"], ["offset"],
                         F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)), ["offset"])
    gaps = prev.where(F.col("prev_offset").isNotNull() & (F.col("offset") > F.col("prev_offset") + 1))
    return gaps.select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("missing")).distinct()


def repeated_records(log: DataFrame) -> DataFrame:
    """Records (topic, partition, offset) present more than once, with their copy count."""
    return (log.groupBy(*TPO).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def one_per_record(log: DataFrame) -> DataFrame:
    """The log with each (topic, partition, offset) once, all envelope columns kept."""
    return log.dropDuplicates(TPO)


def repeated_payloads(log: DataFrame) -> DataFrame:
    """Payload byte strings held by more than one record, with first and last time.

    Copies are merged per record first; the second aggregate is partial on the
    map side, so a very common payload (such as the empty one) is combined
    inside each task before it is shuffled.
    """
    rec = (log.where(F.col("value").isNotNull())
           .groupBy("value", *TPO).agg(F.min("timestamp").alias("ts")))
    return (rec.groupBy("value").agg(F.count(F.lit(1)).alias("records"),
                                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("records") > 1))


def late_records(log: DataFrame, topic: str, allowed_seconds: float = 60.0) -> DataFrame:
    """Records whose timestamp is more than ``allowed_seconds`` behind an earlier offset's."""
    rows = log.where(F.col("topic") == F.lit(topic)).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"))
    d = with_prior_max(rows, ["topic", "partition"], "offset",
                       F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)), "ts", "prior_max_ts")
    late = d.where(seconds_between("prior_max_ts", "ts") > F.lit(allowed_seconds))
    return late.select("partition", "offset", "ts", "prior_max_ts",
                       seconds_between("prior_max_ts", "ts").alias("lateness_s")).dropDuplicates(["partition", "offset"])


def payload_sizes(log: DataFrame) -> DataFrame:
    """Per UTC day: records, null payloads, total and largest bytes, payloads over 1000 bytes."""
    rec = log.select(*TPO, utc_day("timestamp").alias("day"),
                     F.octet_length("value").alias("size")).dropDuplicates(TPO)
    return rec.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("size").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum("size").cast("long"), F.lit(0).cast("long")).alias("total_bytes"),
        F.max("size").cast("long").alias("max_bytes"),
        F.count(F.when(F.col("size") > 1000, 1)).alias("long_payloads"))


def topic_message_count(log: DataFrame) -> DataFrame:
    """Per topic: the sum over partitions of (largest offset + 1), and the partition count."""
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    return ends.groupBy("topic").agg(F.sum("end").cast("long").alias("message_count"),
                                     F.count(F.lit(1)).alias("partitions"))
