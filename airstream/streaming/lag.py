"""Which messages the document store holds, and how long they took, while both are still arriving.

Messages and documents meet in groups per hour and part of the texts, so a very
common text is spread over time.  A group keeps the times of its messages
and documents; when either kind arrives late, it reports the messages whose
earliest confirming document changed.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from airstream.functions.payload import is_valid_text

_HOUR = 3_600_000_000
_CHANGE = "partition int, offset long, micros long, doc_id string, stored long"


def _packed(frame: pd.DataFrame) -> bytes:
    """The frame as bytes for a group's state."""
    table = pa.Table.from_pandas(frame, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def _matcher(limit: int):
    def match(key, frames, state):
        """Reports new messages, and known ones whose earliest document within the limit is another now."""
        arrived = pd.concat(list(frames))
        is_document = arrived["doc_id"].notna()
        documents = arrived.loc[is_document, ["text", "micros", "doc_id"]].set_axis(["text", "stored", "found"], axis=1)
        messages = arrived.loc[~is_document, ["text", "partition", "offset", "micros"]].assign(doc_id=None, reported=False)
        if state.exists:
            known, stored = map(_unpacked, state.get)
            # An empty frame has no types to keep.
            messages = pd.concat([f for f in (known, messages) if len(f)]) if len(known) else messages
            documents = pd.concat([f for f in (stored, documents) if len(f)]) if len(stored) else documents
        messages = messages.drop_duplicates(["partition", "offset"]).sort_values("micros")
        documents = documents.sort_values(["stored", "found"]).drop_duplicates(["text", "stored"])
        matched = pd.merge_asof(messages, documents, left_on="micros", right_on="stored", by="text", direction="forward", tolerance=limit)
        found = matched["found"].astype(object).where(matched["found"].notna(), None)
        changed = ~matched["reported"].astype(bool) | (found.fillna("") != matched["doc_id"].fillna(""))
        matched = matched.assign(doc_id=found, reported=True)
        yield matched.loc[changed, ["partition", "offset", "micros", "doc_id", "stored"]].astype({"stored": "Int64"})
        state.update((_packed(matched[["text", "partition", "offset", "micros", "doc_id", "reported"]]), _packed(documents)))
    return match


def confirmations(envelopes: DataFrame, documents: DataFrame, minutes: int = 60, parts: int = 4) -> DataFrame:
    """New messages, and earlier ones whose confirming document changed: partition, offset, micros, doc_id, stored.

    A document of equal text confirms a message when it was stored 0 to
    ``minutes`` (at most an hour) after it.  Messages that are null or no UTF-8
    are left out.  ``parts`` sets into how many groups an hour's texts are dealt:
    a group's messages and documents must fit in a task's memory.
    """
    text = F.col("value").cast("string")
    hour = F.floor(F.col("micros") / _HOUR)
    messages = (envelopes.where(F.col("value").isNotNull() & is_valid_text("value"))
                .select(F.md5(text.cast("binary")).alias("text"), "partition", "offset", F.unix_micros("timestamp").alias("micros"),
                        F.lit(None).cast("string").alias("doc_id")).withColumn("hour", hour))
    # A document may confirm messages of its own hour and of the one before.
    stored = (documents.where(F.col("mensaje").isNotNull())
              .select(F.md5(F.col("mensaje").cast("binary")).alias("text"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                      F.round(F.col("timestamp") * 1e6).cast("long").alias("micros"), "doc_id")
              .withColumn("hour", F.explode(F.array(hour, hour - 1))))
    both = messages.unionByName(stored).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))
    return both.groupBy("hour", "part").applyInPandasWithState(
        _matcher(minutes * 60_000_000), _CHANGE, "messages binary, documents binary", "append", GroupStateTimeout.NoTimeout)


def message_status(spark: SparkSession, path: str) -> DataFrame:
    """One row per message: partition, offset, ts, stored, doc_id and lag_s of its earliest confirming document."""
    changes = spark.read.schema(_CHANGE).parquet(path)
    found = F.when(F.col("stored").isNotNull(), F.struct("stored", "doc_id"))
    return (changes.groupBy("partition", "offset").agg(F.first("micros").alias("micros"), F.min(found).alias("document"))
            .select("partition", "offset", F.timestamp_micros("micros").alias("ts"), F.col("document").isNotNull().alias("stored"),
                    "document.doc_id", ((F.col("document.stored") - F.col("micros")) / 1e6).alias("lag_s")))
