"""From topic envelopes to flat, typed readings.

The log may hold verbatim copies of a record (same topic, partition and
offset).  Reports that count readings keep one row per record; the parse and
the projection run before the de-duplicating shuffle, so the shuffle carries
a few typed columns instead of raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.functions import payload as P
from airstream.functions.levels import DANGER_MQ7, DANGER_MQ135, dangerous
from airstream.schemas import TOPIC_READINGS

RECORD_KEY = ["partition", "offset"]
FLAT_FIELDS = ["location", "lat", "lon", "mq7", "mq135", "nearest_city", "distance_km"]


def topic_rows(log: DataFrame, topic: str | None = TOPIC_READINGS) -> DataFrame:
    """Rows of one topic (all rows when topic is None)."""
    return log if topic is None else log.where(F.col("topic") == F.lit(topic))


def one_per_record(df: DataFrame, key: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Keep one row per record; copies of a record are equal in every column.

    With ``partitions`` the rows are first hash-partitioned by the key into
    that many partitions, which the de-duplication reuses (no second shuffle).
    """
    key = key or RECORD_KEY
    if partitions:
        df = df.repartition(partitions, *key)
    return df.dropDuplicates(key)


def flat_readings(log: DataFrame, topic: str | None = TOPIC_READINGS, dedup: bool = True,
                  extra: dict[str, Column] | None = None,
                  derived: dict[str, Column] | None = None, partitions: int | None = None,
                  mq7_limit: float = DANGER_MQ7, mq135_limit: float = DANGER_MQ135) -> DataFrame:
    """Parse envelopes into flat readings.

    Columns: partition, offset, ts (envelope time), location, lat, lon, mq7,
    mq135, nearest_city, distance_km, dangerous, plus any ``extra`` columns
    computed from the envelope before de-duplication, and ``derived`` columns
    computed from the parsed ``reading`` struct and the raw ``value``.  With ``dedup`` there
    is one row per (partition, offset) of the topic; otherwise every row stays.
    ``partitions`` fixes the number of partitions of the de-duplicating
    shuffle (see ``one_per_record``).  The limits decide which readings are ``dangerous``.
    """
    extra = extra or {}
    derived = derived or {}
    rows = topic_rows(log, topic)
    parsed = P.with_reading(rows.select("partition", "offset", F.col("timestamp").alias("ts"), "value",
                                        *[c.alias(n) for n, c in extra.items()]))
    if derived:
        parsed = parsed.withColumns(derived)
    fields = P.reading_fields("reading")
    flat = parsed.select("partition", "offset", "ts",
                         *[fields[n].alias(n) for n in FLAT_FIELDS],
                         *extra.keys(), *derived.keys())
    flat = flat.withColumn("dangerous", dangerous("mq7", "mq135", mq7_limit, mq135_limit))
    return one_per_record(flat, partitions=partitions) if dedup else flat


def located(readings: DataFrame) -> DataFrame:
    """Readings whose location has two non-null first elements."""
    return readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def filter_dangerous(readings: DataFrame) -> DataFrame:
    """Readings where both levels are strictly above the danger threshold."""
    return readings.where(F.col("dangerous"))


def decode_payload(envelopes: DataFrame) -> DataFrame:
    """Keep only the payload, as text (``value string``)."""
    return envelopes.select(P.payload_text("value").alias("value"))


def parse_readings(df: DataFrame, value: str = "value") -> DataFrame:
    """The parsed reading as struct column ``data``; no row is dropped."""
    return P.with_reading(df.select(value), value, "data").select("data")


def flatten_readings(df: DataFrame) -> DataFrame:
    """Expand the ``data`` struct one level: location, MQ-7, MQ-135, nearest_city, distance_to_city_km."""
    return df.select("data.*")


def with_unit_count(df: DataFrame) -> DataFrame:
    """Add a constant ``count = 1`` column, the input of ``message_count``."""
    return df.withColumn("count", F.lit(1))


def message_count(df: DataFrame) -> DataFrame:
    """Total of all rows, malformed ones included, as ``message_count`` (one row)."""
    return df.agg(F.count(F.lit(1)).alias("message_count"))
