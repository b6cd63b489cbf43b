"""Health of the topic log: partitions, offsets, copies, late and repeated messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstream.operators import offsets as O
from airstream.operators.readings import flat_readings
from airstream.operators.totals import all_versions, publish_daily_totals
from airstream.schemas import TOPIC_READINGS
from airstream.session import run_folder
from airstream.sources.tables import read_log

LATENESS_SECONDS = 60.0


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, records, offset range, end offset, missing offsets, time range."""
    return O.partition_summary(read_log(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of missing offsets inside each topic partition."""
    return O.offset_gaps(read_log(spark, tables_dir))


def repeated_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records present more than once in the log, with their copy count."""
    return O.repeated_records(read_log(spark, tables_dir))


def write_deduplicated_log(log: DataFrame, out_dir: str) -> str:
    """Write the log with each record once, all envelope columns kept."""
    O.one_per_record(log).write.mode("overwrite").parquet(out_dir)
    return out_dir


def versioned_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily totals as they stood after each arrival day; return all versions together."""
    table = f"{run_folder(spark, 'daily_totals')}/totals"
    return all_versions(spark, table, publish_daily_totals(flat_readings(read_log(spark, tables_dir)), table))


def deduplicated_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log written with each record exactly once; returns the written table."""
    out = write_deduplicated_log(read_log(spark, tables_dir), run_folder(spark, "deduplicated_log"))
    return spark.read.parquet(out)


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published at more than one offset, with first and last time."""
    return O.repeated_payloads(read_log(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than a minute behind a timestamp already written earlier in their partition."""
    return O.late_records(read_log(spark, tables_dir), TOPIC_READINGS, LATENESS_SECONDS)


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: records, null payloads, total and largest bytes, payloads over 1000 bytes."""
    return O.payload_sizes(read_log(spark, tables_dir))


def topic_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages ever written per topic: the sum over partitions of last offset + 1."""
    return O.topic_message_count(read_log(spark, tables_dir))


# The same reports stated in SQL (DuckDB dialect); the tests compare them with the Spark plans.

PARTITION_OFFSET_SUMMARY_SQL = """
WITH rec AS (
  SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS t0, max("timestamp") AS t1
  FROM air_quality_log GROUP BY topic, "partition", "offset")
SELECT topic, "partition", sum(copies)::BIGINT AS "rows", count(*)::BIGINT AS records,
       min("offset") AS min_offset, max("offset") AS max_offset, max("offset") + 1 AS end_offset,
       (max("offset") + 1 - min("offset") - count(*))::BIGINT AS missing, min(t0) AS first_ts, max(t1) AS last_ts
FROM rec GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM air_quality_log),
n AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM n WHERE prev IS NOT NULL AND "offset" > prev + 1
"""

REPEATED_ENVELOPES_SQL = """
SELECT topic, "partition", "offset", count(*)::BIGINT AS copies
FROM air_quality_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

REPEATED_PAYLOADS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM air_quality_log WHERE value IS NOT NULL)
SELECT value, count(*)::BIGINT AS records, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM rec GROUP BY value HAVING count(*) > 1
"""

LATE_MESSAGES_SQL = """
WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM air_quality_log WHERE topic = 'air_quality'),
p AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts FROM rec)
SELECT "partition", "offset", ts, prior_max_ts,
       (epoch_us(prior_max_ts) - epoch_us(ts)) / 1e6 AS lateness_s
FROM p WHERE (epoch_us(prior_max_ts) - epoch_us(ts)) / 1e6 > 60
"""

PAYLOAD_SIZE_STATS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                    octet_length(value) AS size FROM air_quality_log)
SELECT day, count(*)::BIGINT AS messages, count(*) FILTER (WHERE size IS NULL)::BIGINT AS null_values,
       coalesce(sum(size), 0)::BIGINT AS total_bytes, max(size)::BIGINT AS max_bytes,
       count(*) FILTER (WHERE size > 1000)::BIGINT AS long_payloads
FROM rec GROUP BY day
"""

TOPIC_MESSAGE_COUNT_SQL = """
WITH p AS (SELECT topic, "partition", max("offset") + 1 AS e FROM air_quality_log GROUP BY topic, "partition")
SELECT topic, sum(e)::BIGINT AS message_count, count(*)::BIGINT AS partitions FROM p GROUP BY topic
"""
