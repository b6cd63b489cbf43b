"""Topic sources and sinks.

A *source* or *sink* is a dict with ``format`` plus that format's options.
With ``{"format": "kafka", "kafka.bootstrap.servers": ...}`` the jobs talk to
a broker (the deployment adds the ``spark-sql-kafka-0-10`` package); with a
file format such as ``{"format": "parquet", "path": ...}`` the same code reads
envelope files or writes ``key, value`` rows to a folder, which is how the
jobs are tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstream.schemas import ENVELOPE


def file_stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: a folder as is, a single file, in any store, as a pattern."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) and files.getFileStatus(target).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: dict, topic: str, starting: str = "earliest") -> DataFrame:
    """Stream one topic from its earliest retained offset, as Kafka envelopes.

    A file source holds one topic per folder (or file), so every envelope in
    it is a message of the topic.
    """
    opts = {k: v for k, v in source.items() if k not in ("format", "path", "maxFilesPerTrigger")}
    if source["format"] == "kafka":
        return (spark.readStream.format("kafka").options(**opts)
                .option("subscribe", topic).option("startingOffsets", starting).load())
    reader = spark.readStream.schema(ENVELOPE).format(source["format"]).options(**opts)
    if "maxFilesPerTrigger" in source:
        reader = reader.option("maxFilesPerTrigger", str(source["maxFilesPerTrigger"]))
    return reader.load(file_stream_path(spark, source["path"]))


def _sink_options(sink: dict) -> dict:
    return {k: v for k, v in sink.items() if k != "format"}


def publish(df: DataFrame, topic: str, sink: dict, checkpoint: str | None = None) -> StreamingQuery | None:
    """Write ``value`` (and ``key`` if present) rows to a topic.

    A streaming frame returns the started query; a batch frame is written
    once.  For Kafka the ``topic`` column selects the topic; a file sink
    writes to its ``path``.
    """
    cols = [c for c in ("key", "value") if c in df.columns]
    out = df.select(*cols, F.lit(topic).alias("topic"))
    fmt = sink["format"]
    if df.isStreaming:
        w = out.writeStream.format(fmt).options(**_sink_options(sink))
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.start()
    if fmt == "kafka":
        out.write.format("kafka").options(**_sink_options(sink)).save()
    else:
        out.write.mode("append").format(fmt).options(**_sink_options(sink)).save()
    return None
