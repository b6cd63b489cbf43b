"""The streaming jobs run over the topic log as a catch-up stream.

Each function starts its job with ``trigger(availableNow=True)`` on the log
table, waits until the job has caught up, and returns what the job wrote,
read back from its output folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.operators.readings import topic_rows
from airstream.schemas import ENVELOPE, STORED_DOCUMENT, TOPIC_READINGS
from airstream.session import run_folder
from airstream.sources.archive import document_sink, read_csv_archive
from airstream.sources.tables import LOG, STORE, table_path
from airstream.sources.topic import file_stream_path, read_topic
from airstream.sources.versions import read_version
from airstream.streaming import jobs as J
from airstream.streaming.batches import row_count_writer
from airstream.streaming.lag import message_status

CATCH_UP = "available_now"


def log_source(tables_dir: str) -> dict:
    """The log table as a file source of topic envelopes."""
    return {"format": "parquet", "path": table_path(tables_dir, LOG)}


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, log_source(tables_dir), TOPIC_READINGS)


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job wrote; no files are no rows."""
    return spark.read.schema(schema).parquet(path)


def micro_batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per micro-batch of the topic stream, one row per batch."""
    run = run_folder(spark, "batch_counts")
    J.await_all([J.batch_counts_job(_stream(spark, tables_dir), f"{run}/counts", f"{run}/checkpoint", CATCH_UP)])
    return _written(spark, f"{run}/counts", "batch_id long, row_count long")


def running_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running total of all messages after the stream has caught up."""
    run = run_folder(spark, "running_count")
    J.await_all([J.running_count_job(_stream(spark, tables_dir), f"{run}/total", f"{run}/checkpoint", CATCH_UP)])
    return read_version(spark, f"{run}/total")


def running_count_by_city_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running message count per claimed city after the stream has caught up."""
    run = run_folder(spark, "running_count_by_city")
    J.await_all([J.running_count_by_city_job(_stream(spark, tables_dir), f"{run}/counts",
                                             f"{run}/checkpoint", CATCH_UP)])
    return read_version(spark, f"{run}/counts")


def _run_dangerous(spark: SparkSession, tables_dir: str) -> str:
    run = run_folder(spark, "dangerous_readings")
    sink = {"format": "parquet", "path": f"{run}/topic"}
    J.await_all([J.dangerous_readings_job(_stream(spark, tables_dir), sink, f"{run}/locations",
                                          f"{run}/checkpoint", CATCH_UP)])
    return run


def dangerous_readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job: dangerous readings published keyed by location; returns the published rows."""
    run = _run_dangerous(spark, tables_dir)
    return _written(spark, f"{run}/topic", "key string, value string")


def dangerous_locations_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job's per-batch distinct dangerous locations."""
    run = _run_dangerous(spark, tables_dir)
    return _written(spark, f"{run}/locations", "batch_id long, location array<double>")


def danger_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per dangerous reading, published to the alert topic; returns the published rows."""
    run = run_folder(spark, "alerts")
    sink = {"format": "parquet", "path": f"{run}/topic"}
    J.await_all([J.alerts_job(_stream(spark, tables_dir), sink, f"{run}/checkpoint", trigger=CATCH_UP)])
    return _written(spark, f"{run}/topic", "value string")


def csv_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payload archived to CSV; returns the archive read back."""
    run = run_folder(spark, "csv_archive")
    J.await_all([J.csv_archive_job(_stream(spark, tables_dir), f"{run}/archive", f"{run}/checkpoint", CATCH_UP)])
    return read_csv_archive(spark, f"{run}/archive").select("Mensaje")


def document_store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payload stored as a document with its ingestion time; returns the documents."""
    run = run_folder(spark, "documents")
    sink = document_sink(path=f"{run}/air_quality/readings")
    J.await_all([J.document_store_job(_stream(spark, tables_dir), sink, f"{run}/checkpoint", trigger=CATCH_UP)])
    return spark.read.schema("mensaje string, timestamp double").json(f"{run}/air_quality/readings").select(
        "mensaje", "timestamp")


FAN_OUT_BRANCHES = ("batch_counts", "dangerous", "csv_archive", "documents")


def fan_out_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four branches with independent progress over one topic; messages each branch consumed."""
    run = run_folder(spark, "fan_out")
    branches = [
        J.Branch("batch_counts", [row_count_writer(f"{run}/counts")]),
        J.Branch("dangerous", J.dangerous_writers({"format": "parquet", "path": f"{run}/topic"},
                                                  f"{run}/locations"), parsed=True),
        J.Branch("csv_archive", [J.csv_writer(f"{run}/archive")]),
        J.Branch("documents", [J.documents_writer(document_sink(path=f"{run}/air_quality/readings"))]),
    ]
    queries = J.fan_out(lambda: _stream(spark, tables_dir), branches, f"{run}/checkpoints",
                        seen_path=f"{run}/seen", trigger=CATCH_UP)
    J.await_all(queries)
    seen = spark.read.parquet(f"{run}/seen")
    return seen.groupBy("branch").agg(F.sum("row_count").cast("long").alias("messages_seen"))


def watermarked_hourly_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly messages and dangerous readings by envelope time, dropping rows behind the watermark."""
    run = run_folder(spark, "hourly_counts")
    J.await_all([J.hourly_counts_job(_stream(spark, tables_dir), f"{run}/hours", f"{run}/checkpoint",
                                     trigger=CATCH_UP)])
    return _written(spark, f"{run}/hours", "hour timestamp, messages long, dangerous long")


def station_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of every station location after the stream has caught up."""
    run = run_folder(spark, "station_status")
    J.await_all([J.station_status_job(_stream(spark, tables_dir), f"{run}/status", f"{run}/checkpoint", CATCH_UP)])
    return read_version(spark, f"{run}/status")


def unique_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic passed on with each record once; returns the records as written."""
    run = run_folder(spark, "unique_messages")
    J.await_all([J.unique_messages_job(_stream(spark, tables_dir), f"{run}/records", f"{run}/checkpoint", CATCH_UP)])
    return spark.read.schema(ENVELOPE).parquet(f"{run}/records")


def station_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's periods of activity, from the stream of distinct records."""
    run = run_folder(spark, "station_sessions")
    J.await_all([J.unique_messages_job(_stream(spark, tables_dir), f"{run}/records", f"{run}/unique", CATCH_UP)])
    records = read_topic(spark, {"format": "parquet", "path": f"{run}/records"}, TOPIC_READINGS)
    J.await_all([J.station_sessions_job(topic_rows(records), f"{run}/sessions", f"{run}/checkpoint", trigger=CATCH_UP)])
    return read_version(spark, f"{run}/sessions")


def store_lag_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message as stored, with its delay, or as overdue after an hour."""
    run = run_folder(spark, "store_lag")
    documents = spark.readStream.schema(STORED_DOCUMENT).parquet(file_stream_path(spark, table_path(tables_dir, STORE)))
    J.await_all([J.store_lag_job(topic_rows(_stream(spark, tables_dir)), documents, f"{run}/status", f"{run}/checkpoint", trigger=CATCH_UP)])
    return message_status(spark, f"{run}/status")
