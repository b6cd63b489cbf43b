"""The streaming jobs of the pipeline.

Every job reads a stream of topic envelopes (see ``sources.topic.read_topic``)
and keeps its progress in its own checkpoint folder, so a restarted job
handles only messages it has not yet committed.  Jobs built on ``per_batch``
write per-batch partitions that a re-run batch replaces, which makes file
outputs exactly-once; Kafka and MongoDB outputs are at-least-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstream.functions.levels import DANGER_MQ7, DANGER_MQ135, dangerous
from airstream.functions.payload import reading_fields, with_reading
from airstream.operators.publish import alert_json, keyed_by_location
from airstream.operators.readings import flat_readings
from airstream.operators.stations import joined_sessions, sessions
from airstream.schemas import TOPIC_ALERTS, TOPIC_DANGEROUS
from airstream.sources.archive import CSV_OPTIONS, archive_rows, documents
from airstream.sources.topic import publish
from airstream.sources.versions import read_version, versions
from airstream.streaming.batches import (BatchWriter, apply_trigger, distinct_locations_writer, per_batch,
                                         row_count_writer, table_writer, together, write_batch_partition)
from airstream.streaming.lag import confirmations
from airstream.streaming.unique import unique_records

DEFAULT_ALERT = "Dangerous emissions detected"


def with_readings(envelopes: DataFrame, mq7_limit: float = DANGER_MQ7, mq135_limit: float = DANGER_MQ135) -> DataFrame:
    """Envelopes with the parsed ``reading``, its ``location`` and a ``dangerous`` flag under the given limits."""
    r = with_reading(envelopes)
    return r.withColumns({
        "location": F.col("reading")["location"],
        "dangerous": dangerous(F.col("reading")["MQ-7"]["pollution_level"],
                               F.col("reading")["MQ-135"]["pollution_level"], mq7_limit, mq135_limit),
    })


def topic_writer(topic: str, sink: dict, rows) -> BatchWriter:
    """Publish ``rows(batch)`` (key/value) to a topic; file sinks replace the batch's partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = rows(batch)
        if sink["format"] == "kafka":
            publish(out, topic, sink)
        else:
            write_batch_partition(out.withColumn("topic", F.lit(topic)), sink["path"], batch_id,
                                  sink["format"])
    return write


def dangerous_writers(topic_sink: dict, locations_path: str | None,
                      topic: str = TOPIC_DANGEROUS) -> list[BatchWriter]:
    """Publish dangerous readings keyed by location, and record each batch's distinct locations."""
    writers = [topic_writer(topic, topic_sink, keyed_by_location)]
    if locations_path:
        writers.append(distinct_locations_writer(locations_path))
    write = together(writers)
    return [lambda batch, i: write(batch.where(F.col("dangerous")).select("reading", "location"), i)]


def dangerous_readings_job(envelopes: DataFrame, topic_sink: dict, locations_path: str | None,
                           checkpoint: str, trigger: str | None = None, mq7_limit: float = DANGER_MQ7,
                           mq135_limit: float = DANGER_MQ135) -> StreamingQuery:
    """The main job: parse readings, keep dangerous ones, publish them keyed by location
    and record the distinct dangerous locations of every micro-batch."""
    return per_batch(with_readings(envelopes, mq7_limit, mq135_limit), dangerous_writers(topic_sink, locations_path),
                     checkpoint, trigger)


def alerts_job(envelopes: DataFrame, sink: dict, checkpoint: str, message: str | Column = DEFAULT_ALERT,
               trigger: str | None = None, topic: str = TOPIC_ALERTS, mq7_limit: float = DANGER_MQ7,
               mq135_limit: float = DANGER_MQ135) -> StreamingQuery:
    """One unkeyed ``{"message": ...}`` per dangerous reading, published from the executors."""
    alerts = with_readings(envelopes, mq7_limit, mq135_limit).where(F.col("dangerous")).select(alert_json(message).alias("value"))
    return per_batch(alerts, [topic_writer(topic, sink, lambda b: b)], checkpoint, trigger)


def batch_counts_job(envelopes: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """The number of messages of every micro-batch, as a ``batch_id, row_count`` table."""
    return per_batch(envelopes, [row_count_writer(path)], checkpoint, trigger)


def csv_writer(path: str) -> BatchWriter:
    return lambda batch, batch_id: write_batch_partition(archive_rows(batch), path, batch_id, "csv", CSV_OPTIONS)


def csv_archive_job(envelopes: DataFrame, path: str, checkpoint: str,
                    trigger: str | None = None) -> StreamingQuery:
    """Archive every raw payload as one CSV field under the header ``Mensaje``."""
    return per_batch(envelopes, [csv_writer(path)], checkpoint, trigger)


def documents_writer(sink: dict, clock: str | None = None) -> BatchWriter:
    def write(batch: DataFrame, batch_id: int) -> None:
        docs = documents(batch, F.col(clock) if clock else None)
        if sink["format"] == "mongodb":
            docs.write.format("mongodb").mode("append").options(
                **{k: v for k, v in sink.items() if k != "format"}).save()
        else:
            write_batch_partition(docs, sink["path"], batch_id, sink["format"])
    return write


def document_store_job(envelopes: DataFrame, sink: dict, checkpoint: str, clock: str | None = None,
                       trigger: str | None = None) -> StreamingQuery:
    """Store every raw payload with its ingestion time as a document.

    ``clock`` names an envelope column to use as the time instead of the
    processing time, for replaying a log.
    """
    return per_batch(envelopes, [documents_writer(sink, clock)], checkpoint, trigger)


def running_count_job(envelopes: DataFrame, table: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """A running total of all messages; every batch publishes the one-row table anew."""
    total = envelopes.groupBy().agg(F.count(F.lit(1)).alias("message_count"))
    w = (total.writeStream.outputMode("complete").foreachBatch(table_writer(table))
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def running_count_by_city_job(envelopes: DataFrame, table: str, checkpoint: str,
                              trigger: str | None = None) -> StreamingQuery:
    """A running message count per claimed city (malformed messages in the null group)."""
    counts = (with_reading(envelopes).select(F.col("reading")["nearest_city"].alias("nearest_city"))
              .groupBy("nearest_city").agg(F.count(F.lit(1)).alias("message_count")))
    w = (counts.writeStream.outputMode("complete").foreachBatch(table_writer(table))
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def station_status_job(envelopes: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """The latest reading of every location, published anew after every batch.

    The latest has the greatest envelope time, then partition, then offset,
    however late others arrive.  The state holds one reading per location.
    """
    order = ["ts", "partition", "offset"]
    fields = reading_fields("reading")
    flat = with_readings(envelopes.withColumnRenamed("timestamp", "ts")).select(
        *[fields[n].alias(n) for n in ("lat", "lon", "mq7", "mq135", "nearest_city")], *order, "dangerous")
    latest = F.max_by(F.struct(*order, "mq7", "mq135", "nearest_city", "dangerous"), F.struct(*order))
    status = (flat.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("lat", "lon")
              .agg(latest.alias("latest")).select("lat", "lon", "latest.*"))
    w = (status.writeStream.outputMode("complete").foreachBatch(table_writer(table))
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def unique_messages_job(envelopes: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every record of the topic to a folder once, whenever its copies arrive (see ``unique``)."""
    w = (unique_records(envelopes).writeStream.outputMode("append").format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


def station_sessions_job(unique_envelopes: DataFrame, table: str, checkpoint: str, hours: float = 6.0,
                         trigger: str | None = None) -> StreamingQuery:
    """Each location's periods of activity, published anew after every batch of distinct records.

    A batch is first reduced to its own sessions.  These are joined with the
    ones published last, so a late message may extend, join or add sessions.
    """
    def updated(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        found = sessions(flat_readings(batch, topic=None, dedup=False), hours)
        if versions(spark, table):
            found = found.unionByName(read_version(spark, table))
        return joined_sessions(found, hours)

    return per_batch(unique_envelopes, [table_writer(table, updated)], checkpoint, trigger)


def store_lag_job(envelopes: DataFrame, documents: DataFrame, path: str, checkpoint: str, minutes: int = 60,
                  trigger: str | None = None) -> StreamingQuery:
    """Match messages with the documents that confirm them, whichever arrives first.

    Every batch of either stream adds what it changed; ``lag.message_status``
    reads the table of all messages from it.
    """
    return per_batch(confirmations(envelopes, documents, minutes), [lambda batch, i: write_batch_partition(batch, path, i)],
                     checkpoint, trigger)


def hourly_counts_job(envelopes: DataFrame, path: str, checkpoint: str, delay: str = "1 hour",
                      trigger: str | None = None) -> StreamingQuery:
    """Messages and dangerous readings per hour of envelope time, with a watermark.

    An hour is written once the watermark (latest time seen minus ``delay``)
    passes its end; rows older than the watermark are dropped.  As in Spark's
    stateful operators generally, lateness is judged against the previous
    micro-batch's watermark.
    """
    counts = (with_readings(envelopes).withWatermark("timestamp", delay)
              .groupBy(F.window("timestamp", "1 hour"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count(F.when(F.col("dangerous"), 1)).alias("dangerous"))
              .select(F.col("window.start").alias("hour"), "messages", "dangerous"))
    w = (counts.writeStream.outputMode("append").format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint))
    return apply_trigger(w, trigger).start()


@dataclass
class Branch:
    """One branch of a fan-out: its writers and whether it reads parsed readings."""
    name: str
    writers: list[BatchWriter]
    parsed: bool = False


def fan_out(envelope_stream, branches: list[Branch], checkpoint_root: str, seen_path: str | None = None,
            trigger: str | None = None) -> list[StreamingQuery]:
    """Start one query per branch, each with its own read of the topic and its own checkpoint.

    ``envelope_stream`` is a zero-argument function returning a fresh
    streaming frame, so no branch shares progress with another.  With
    ``seen_path`` every branch also records the messages it consumed per
    batch, under ``branch=<name>``.
    """
    def consumer(branch: Branch) -> BatchWriter:
        write = together(branch.writers)
        count = row_count_writer(f"{seen_path}/branch={branch.name}") if seen_path else None

        def consume(batch: DataFrame, batch_id: int) -> None:
            write(with_readings(batch) if branch.parsed else batch, batch_id)
            if count:
                # Reading the messages again costs less than keeping them all for a count.
                count(batch, batch_id)
        return consume

    return [per_batch(envelope_stream(), [consumer(b)], f"{checkpoint_root}/{b.name}", trigger) for b in branches]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; as soon as one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            # Waiting on one query alone would miss the failure of another.
            running = [q for q in running if not q.awaitTermination(1)]
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
