"""Per-micro-batch outputs.

``per_batch`` runs several batch writers on each micro-batch; the batch is
written once when more than one writer reads it, so that each reads only the
columns it needs, in splits of bounded size.  Writers that keep per-batch
tables overwrite only their query's partition of the batch, so a batch that is re-run
after a failure replaces its rows instead of adding them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstream.session import kept
from airstream.sources.versions import drop_version, publish_version

BatchWriter = Callable[[DataFrame, int], None]

# Readers that have just opened a version get this many batches of time to read it.
KEPT_VERSIONS = 10


def apply_trigger(writer, trigger: str | None):
    """``None``: as soon as possible; ``"available_now"``: catch up and stop; else a processing-time interval."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def together(writers: list[BatchWriter]) -> BatchWriter:
    """One writer that computes a batch once and hands it to every one of ``writers``."""
    if len(writers) == 1:
        return writers[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept(batch, "batch") as shared:
            for writer in writers:
                writer(shared, batch_id)
    return write


def per_batch(stream: DataFrame, writers: list[BatchWriter], checkpoint: str,
              trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Apply every writer to each micro-batch, in append mode with a checkpoint."""
    w = stream.writeStream.foreachBatch(together(writers)).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return apply_trigger(w, trigger).start()


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                          options: dict | None = None) -> None:
    """Write rows under ``query_id=<id>/batch_id=<id>`` of a folder, replacing only that partition.

    The query's id lives in its checkpoint: a restarted query goes on with its
    own partitions, and one with a new checkpoint adds to what others wrote.
    """
    query_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    (df.withColumns({"query_id": F.lit(query_id), "batch_id": F.lit(batch_id).cast("long")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**(options or {})).partitionBy("query_id", "batch_id").format(fmt).save(path))


def row_count_writer(path: str) -> BatchWriter:
    """Record the number of messages of each batch as ``batch_id, row_count``."""
    return lambda batch, batch_id: write_batch_partition(
        batch.agg(F.count(F.lit(1)).alias("row_count")), path, batch_id)


def distinct_locations_writer(path: str) -> BatchWriter:
    """Record the distinct ``location`` arrays of each batch (distinct within the batch only)."""
    return lambda batch, batch_id: write_batch_partition(
        batch.select("location").distinct(), path, batch_id)


def batch_label(df: DataFrame, batch_id: int) -> str:
    """A name for the batch that stays the same when it is run again."""
    return f"{df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId') or 'none'}/{batch_id}"


def table_writer(path: str, table: Callable[[DataFrame], DataFrame] | None = None, keep: int = KEPT_VERSIONS) -> BatchWriter:
    """Publish each batch, or the ``table`` made from it, as the next whole version (see ``sources.versions``).

    Of the versions that this run of the job published, the last ``keep`` stay.
    """
    mine = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = publish_version(table(batch) if table else batch, path, batch_label(batch, batch_id))
        if folder:
            mine.append(folder)
        while len(mine) > keep:
            drop_version(batch.sparkSession, path, mine.pop(0))
    return write
