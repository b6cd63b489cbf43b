"""Reports over the periodic end-offset listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstream.operators import listing as LO
from airstream.schemas import TOPIC_READINGS
from airstream.session import run_folder
from airstream.sources import listing as LS
from airstream.sources.tables import read_listing, read_log


def write_parsed_listing(listing: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid lines as typed rows and invalid non-empty lines to a quarantine table."""
    parsed = LS.parse_listing(listing).persist()
    table, quarantine = f"{out_dir}/lines", f"{out_dir}/quarantine"
    try:
        LS.valid_lines(parsed.drop("clean", "topic", "partition", "end_offset", "valid")) \
            .write.mode("overwrite").parquet(table)
        LS.invalid_lines(parsed.drop("clean", "topic", "partition", "end_offset", "valid")) \
            .write.mode("overwrite").parquet(quarantine)
    finally:
        parsed.unpersist()
    return table, quarantine


def offset_listing_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse listing lines into typed rows (invalid lines quarantined); returns the typed table."""
    table, _ = write_parsed_listing(read_listing(spark, tables_dir), run_folder(spark, "offset_listing"))
    return spark.read.parquet(table).select(*LS.PARSED_COLUMNS)


def topic_size_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic at each listing run: the sum of its partitions' end offsets."""
    sizes = LO.topic_sizes(LS.valid_lines(read_listing(spark, tables_dir)))
    return sizes.select("snapshot_id", "listed_at", "topic", "partitions", "messages")


def topic_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages added per topic between consecutive listing runs, and per hour."""
    return LO.topic_growth(LO.topic_sizes(LS.valid_lines(read_listing(spark, tables_dir))))


def listing_vs_log_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readings partition's latest listed end offset against the end seen in the log."""
    return LO.listed_vs_log(LS.valid_lines(read_listing(spark, tables_dir)),
                            read_log(spark, tables_dir), TOPIC_READINGS)


# The same reports stated in SQL (DuckDB dialect); the tests compare them with the Spark plans.

_VALID_LINES_SQL = """
WITH c AS (SELECT snapshot_id, line_no, listed_at,
                  CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
           FROM offset_listing),
v AS (SELECT snapshot_id, line_no, listed_at, split_part(clean, ':', 1) AS topic,
             CAST(split_part(clean, ':', 2) AS INTEGER) AS "partition",
             CAST(split_part(clean, ':', 3) AS BIGINT) AS end_offset
      FROM c WHERE regexp_full_match(clean, '[A-Za-z0-9._-]+:[0-9]+:[0-9]+'))
"""

OFFSET_LISTING_PARSE_SQL = _VALID_LINES_SQL + """
SELECT snapshot_id, line_no, listed_at, topic, "partition", end_offset FROM v
"""

_SIZES_SQL = _VALID_LINES_SQL + """,
pp AS (SELECT snapshot_id, topic, "partition", max(end_offset) AS e, min(listed_at) AS listed_at
       FROM v GROUP BY snapshot_id, topic, "partition"),
s AS (SELECT snapshot_id, topic, min(listed_at) AS listed_at, count(*)::BIGINT AS partitions,
             sum(e)::BIGINT AS messages FROM pp GROUP BY snapshot_id, topic)
"""

TOPIC_SIZE_PER_SNAPSHOT_SQL = _SIZES_SQL + """
SELECT snapshot_id, listed_at, topic, partitions, messages FROM s
"""

TOPIC_GROWTH_RATE_SQL = _SIZES_SQL + """,
g AS (SELECT *, lag(messages) OVER w AS pm, lag(listed_at) OVER w AS pa FROM s
      WINDOW w AS (PARTITION BY topic ORDER BY listed_at, snapshot_id))
SELECT topic, snapshot_id, listed_at, messages, messages - pm AS added,
       CASE WHEN epoch_us(listed_at) <> epoch_us(pa)
            THEN (messages - pm) / ((epoch_us(listed_at) - epoch_us(pa)) / 3.6e9) END AS per_hour
FROM g
"""

LISTING_VS_LOG_END_OFFSETS_SQL = _VALID_LINES_SQL + """,
l AS (SELECT "partition", max("offset") + 1 AS log_end FROM air_quality_log WHERE topic = 'air_quality' GROUP BY "partition"),
r AS (SELECT "partition", arg_max(listed_at, (listed_at, snapshot_id, end_offset)) AS listed_at,
             arg_max(end_offset, (listed_at, snapshot_id, end_offset)) AS listed_end
      FROM v WHERE topic = 'air_quality' GROUP BY "partition")
SELECT l."partition", log_end, listed_at, listed_end, log_end - listed_end AS behind
FROM l LEFT JOIN r ON l."partition" = r."partition"
"""
