"""Flat sensor samples awaiting enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.functions.geodesic import valid_position

SAMPLE_REASONS = ("null_coordinate", "bad_coordinate", "missing_level", "nan_level")


def one_per_sample(samples: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per sample_id; rows sharing an id are verbatim copies.

    With ``partitions`` the samples are hash-partitioned by sample_id into that
    many partitions first, and later work keyed by sample_id reuses them.
    """
    if partitions:
        samples = samples.repartition(partitions, "sample_id")
    return samples.dropDuplicates(["sample_id"])


def usable(lat: str = "lat", lon: str = "lon") -> Column:
    """Position present, finite and within latitude and longitude bounds."""
    return valid_position(lat, lon, check_lon=True)


def sample_reason() -> Column:
    """The first failing check of a sample, or null when it can be enriched and judged."""
    lat, lon, m7, m135 = F.col("lat"), F.col("lon"), F.col("mq7"), F.col("mq135")
    return (F.when(lat.isNull() | lon.isNull(), "null_coordinate")
            .when(~usable(), "bad_coordinate")
            .when(m7.isNull() | m135.isNull(), "missing_level")
            .when(F.isnan(m7) | F.isnan(m135), "nan_level"))
