"""Raw-payload archives: a CSV folder and a document store.

CSV files follow the usual spreadsheet dialect: a ``Mensaje`` header in every
file, fields with commas, quotes or line breaks quoted and inner quotes
doubled, spaces kept.  Documents go to any Spark sink; with the MongoDB
connector on the classpath, ``{"format": "mongodb", "database": ...,
"collection": ...}`` appends to a collection, while a file format such as
``json`` writes the same documents to a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.functions.payload import payload_text
from airstream.functions.timecols import epoch_seconds

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DOCUMENT_DATABASE = "air_quality"
DOCUMENT_COLLECTION = "readings"


def archive_rows(envelopes: DataFrame) -> DataFrame:
    """One ``Mensaje`` row per message with a value: the payload as UTF-8 text."""
    return envelopes.where(F.col("value").isNotNull()).select(payload_text("value").alias("Mensaje"))


def read_csv_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive folder back; multi-line fields return each payload exactly."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema("Mensaje string").csv(path))


def documents(envelopes: DataFrame, clock: Column | None = None) -> DataFrame:
    """One document per message with a value: ``mensaje`` text and ``timestamp`` in epoch seconds.

    The timestamp is the processing time (one value per micro-batch) unless
    ``clock`` supplies a timestamp column, as when replaying a log.
    """
    ts = clock if clock is not None else F.current_timestamp()
    return envelopes.where(F.col("value").isNotNull()).select(
        payload_text("value").alias("mensaje"), epoch_seconds(ts).alias("timestamp"))


def document_sink(path: str | None = None, uri: str | None = None) -> dict:
    """A sink for the ``air_quality.readings`` collection, or a JSON folder standing in for it."""
    if uri:
        return {"format": "mongodb", "connection.uri": uri,
                "database": DOCUMENT_DATABASE, "collection": DOCUMENT_COLLECTION}
    return {"format": "json", "path": path}
