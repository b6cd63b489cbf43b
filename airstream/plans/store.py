"""Reports over the document store and its agreement with the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstream.operators import store as ST
from airstream.schemas import TOPIC_READINGS
from airstream.session import run_folder
from airstream.sources.tables import read_log, read_store


def store_archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload texts whose count in the log differs from their count in the store."""
    return ST.reconcile(ST.log_texts(read_log(spark, tables_dir), TOPIC_READINGS), read_store(spark, tables_dir))


def store_missing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose payload never reached the store."""
    return ST.missing_from_store(ST.log_texts(read_log(spark, tables_dir), TOPIC_READINGS),
                                 read_store(spark, tables_dir))


def store_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store repaired to one document per record, and the surplus documents; return the repaired store."""
    run = run_folder(spark, "store_backfill")
    repaired, surplus = ST.backfill(ST.message_texts(read_log(spark, tables_dir), TOPIC_READINGS), read_store(spark, tables_dir))
    surplus.write.parquet(f"{run}/surplus")
    repaired.write.parquet(f"{run}/readings")
    return spark.read.schema(repaired.schema).parquet(f"{run}/readings")


def store_hourly_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents, and empty ones, per UTC hour of insert time."""
    return ST.hourly_inserts(read_store(spark, tables_dir))


def store_ingestion_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from envelope time to store time for payloads seen once on each side."""
    return ST.ingestion_latency(ST.log_texts(read_log(spark, tables_dir), TOPIC_READINGS),
                                read_store(spark, tables_dir))


def stored_dangerous_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangerous readings read back out of the store as flat rows."""
    return ST.stored_dangerous(read_store(spark, tables_dir))


# The same reports stated in SQL (DuckDB dialect); the tests compare them with the Spark plans.

_LOG_TEXTS_SQL = """
WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts, value FROM air_quality_log
             WHERE topic = 'air_quality' AND value IS NOT NULL),
t AS (SELECT "partition", "offset", ts, try(decode(value)) AS text FROM rec),
texts AS (SELECT * FROM t WHERE text IS NOT NULL)
"""

STORE_ARCHIVE_RECONCILIATION_SQL = _LOG_TEXTS_SQL + """,
lg AS (SELECT text, count(*) AS n FROM texts GROUP BY text),
st AS (SELECT mensaje AS text, count(*) AS m FROM stored_readings WHERE mensaje IS NOT NULL GROUP BY mensaje)
SELECT coalesce(lg.text, st.text) AS mensaje, coalesce(n, 0)::BIGINT AS log_records,
       coalesce(m, 0)::BIGINT AS stored, (coalesce(m, 0) - coalesce(n, 0))::BIGINT AS excess
FROM lg FULL OUTER JOIN st ON lg.text = st.text
WHERE coalesce(n, 0) <> coalesce(m, 0)
"""

STORE_MISSING_MESSAGES_SQL = _LOG_TEXTS_SQL + """
SELECT "partition", "offset", ts FROM texts
WHERE NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.mensaje = texts.text)
"""

STORE_INGESTION_LATENCY_SQL = _LOG_TEXTS_SQL + """,
lg AS (SELECT text, count(*) AS n, min("partition") AS "partition", min("offset") AS "offset", min(ts) AS ts
       FROM texts GROUP BY text HAVING count(*) = 1),
st AS (SELECT mensaje AS text, count(*) AS m, min(doc_id) AS doc_id, min("timestamp") AS t
       FROM stored_readings WHERE mensaje IS NOT NULL GROUP BY mensaje HAVING count(*) = 1)
SELECT "partition", "offset", doc_id, t - epoch_us(ts) / 1e6 AS latency_s
FROM lg JOIN st ON lg.text = st.text
"""

STORE_HOURLY_INSERTS_SQL = """
SELECT to_timestamp(floor("timestamp" / 3600) * 3600) AS hour, count(*)::BIGINT AS documents,
       count(*) FILTER (WHERE mensaje = '')::BIGINT AS empty
FROM stored_readings GROUP BY 1
"""
