"""Reconciling the document store with the topic log.

Log payloads are compared with stored texts code point for code point.  Both
sides are first reduced to one row per distinct text (partial aggregation),
so a very common text such as the empty payload is one row on each side of
the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.functions import payload as P
from airstream.functions.timecols import epoch_seconds, time_bucket
from airstream.operators.readings import one_per_record, topic_rows
from airstream.operators.sequences import with_rank
from airstream.session import written


def message_texts(log: DataFrame, topic: str) -> DataFrame:
    """Every row of the topic with a non-null, valid UTF-8 payload, copies included: partition, offset, ts, text."""
    rows = topic_rows(log, topic).where(F.col("value").isNotNull() & P.is_valid_text("value"))
    return rows.select("partition", "offset", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("text"))


def log_texts(log: DataFrame, topic: str) -> DataFrame:
    """One row per record of the topic with a non-null, valid UTF-8 payload: partition, offset, ts, text."""
    return one_per_record(message_texts(log, topic))


def reconcile(texts: DataFrame, store: DataFrame) -> DataFrame:
    """Texts whose count in the log differs from their count in the store."""
    lg = texts.groupBy("text").agg(F.count(F.lit(1)).alias("log_records"))
    st = (store.where(F.col("mensaje").isNotNull())
          .groupBy(F.col("mensaje").alias("text")).agg(F.count(F.lit(1)).alias("stored")))
    j = lg.join(st, "text", "full_outer").select(
        F.col("text").alias("mensaje"),
        F.coalesce("log_records", F.lit(0)).alias("log_records"),
        F.coalesce("stored", F.lit(0)).alias("stored"))
    return (j.where(F.col("log_records") != F.col("stored"))
            .withColumn("excess", F.col("stored") - F.col("log_records")))


def missing_from_store(texts: DataFrame, store: DataFrame) -> DataFrame:
    """Records whose text no document holds."""
    stored = store.where(F.col("mensaje").isNotNull()).select(F.col("mensaje").alias("text")).distinct()
    return texts.join(stored, "text", "left_anti").select("partition", "offset", "ts")


def ingestion_latency(texts: DataFrame, store: DataFrame) -> DataFrame:
    """Store time minus envelope time for texts held by exactly one record and one document."""
    lg = (texts.groupBy("text").agg(F.count(F.lit(1)).alias("n"),
                                    F.min(F.struct("partition", "offset", "ts")).alias("r"))
          .where(F.col("n") == 1))
    st = (store.where(F.col("mensaje").isNotNull())
          .groupBy(F.col("mensaje").alias("text"))
          .agg(F.count(F.lit(1)).alias("m"), F.min(F.struct("doc_id", "timestamp")).alias("d"))
          .where(F.col("m") == 1))
    j = lg.join(st, "text")
    return j.select(F.col("r.partition").alias("partition"), F.col("r.offset").alias("offset"),
                    F.col("d.doc_id").alias("doc_id"),
                    (F.col("d.timestamp") - epoch_seconds(F.col("r.ts"))).alias("latency_s"))


def backfill(texts: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair every record of ``texts`` with its own document: (the repaired store, the surplus documents).

    Among equal texts the k-th record, by time, belongs to the k-th document.
    The repaired store has a row per record, ``added`` where no document was
    left for it; documents without a record keep all their columns.  ``texts``
    may hold copies of a record.  Ranks are taken per text and hour, so a very
    common text is spread over many tasks.  They travel with a short digest, and
    each text itself only once, to its record's pair.
    """
    def digest(text: str) -> Column:
        return F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("digest")

    records = one_per_record(texts.select("partition", "offset", "ts", digest("text")))
    ranked = with_rank(written(records, "log_digests"), ["digest"], ["ts", "partition", "offset"], time_bucket("ts", 3600), "k")
    kept = with_rank(written(store.where(F.col("mensaje").isNotNull()).select(digest("mensaje"), "doc_id", "timestamp"), "store_digests"),
                     ["digest"], ["timestamp", "doc_id"], F.floor(F.col("timestamp") / 3600), "k")
    pairs = written(ranked.join(kept, ["digest", "k"]).select("partition", "offset", "doc_id", "timestamp"), "paired_documents")
    repaired = one_per_record(texts).join(pairs, ["partition", "offset"], "left").select(
        "partition", "offset", F.col("text").alias("mensaje"), "doc_id",
        F.coalesce("timestamp", epoch_seconds("ts")).alias("timestamp"), F.col("doc_id").isNull().alias("added"))
    return repaired, store.join(pairs.select("doc_id"), "doc_id", "left_anti").select(store.columns)


def hourly_inserts(store: DataFrame) -> DataFrame:
    """Documents and empty documents per UTC hour of insert time (epoch seconds)."""
    hour = F.timestamp_seconds((F.floor(F.col("timestamp") / F.lit(3600.0)) * F.lit(3600)))
    return store.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("mensaje") == F.lit(""), 1)).alias("empty"))


def stored_dangerous(store: DataFrame) -> DataFrame:
    """Dangerous readings parsed back out of stored documents."""
    from airstream.functions.levels import dangerous
    parsed = P.with_reading(store.select("doc_id", "timestamp", "mensaje"), "mensaje")
    f = P.reading_fields("reading")
    flat = parsed.select("doc_id", f["lat"].alias("lat"), f["lon"].alias("lon"), f["mq7"].alias("mq7"),
                         f["mq135"].alias("mq135"), f["nearest_city"].alias("nearest_city"), "timestamp")
    return flat.where(dangerous("mq7", "mq135"))
