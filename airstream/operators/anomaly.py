"""A per-location model of normal levels, learned from history.

For every location the model keeps the count, mean and sample standard
deviation of each sensor's levels over a training period (all readings
before a cutoff time).  Later readings of the location are scored with
z = (level - mean) / max(std, floor); a reading is flagged when either
sensor's |z| exceeds the threshold or its level is NaN.  Locations with too
little history are not scored.

The model is a partial aggregate per location, so a busy station is combined
inside each task; scoring joins readings to the model on the location, and
adaptive execution broadcasts the model when its measured size is small or
splits a skewed station across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstream.functions.levels import usable_level

SENSORS = ("mq7", "mq135")
MIN_HISTORY = 5
Z_LIMIT = 4.0
STD_FLOOR = 1.0


def fit(history: DataFrame) -> DataFrame:
    """Per (lat, lon): n, mean and std of each usable level."""
    aggs = []
    for s in SENSORS:
        u = usable_level(s)
        aggs += [F.count(u).alias(f"n_{s}"), F.avg(u).alias(f"mean_{s}"), F.stddev_samp(u).alias(f"std_{s}")]
    return history.groupBy("lat", "lon").agg(*aggs)


def score(readings: DataFrame, model: DataFrame, z_limit: float = Z_LIMIT,
          min_history: int = MIN_HISTORY, std_floor: float = STD_FLOOR) -> DataFrame:
    """Readings with z-scores against their location's model, and an ``anomaly`` flag."""
    j = readings.join(model, ["lat", "lon"])
    flags = []
    for s in SENSORS:
        spread = F.greatest(F.coalesce(F.col(f"std_{s}"), F.lit(0.0)), F.lit(std_floor))
        known = F.col(f"n_{s}") >= min_history
        j = j.withColumn(f"z_{s}", F.when(known, (F.col(s) - F.col(f"mean_{s}")) / spread))
        flags.append(known & F.col(s).isNotNull() & (F.isnan(s) | (F.abs(F.col(f"z_{s}")) > F.lit(z_limit))))
    return j.withColumn("anomaly", F.coalesce(flags[0] | flags[1], F.lit(False)))


def split_time(readings: DataFrame, share: float) -> object:
    """The time splitting the readings' span at ``share`` (one scalar aggregate)."""
    span = readings.agg(F.min("ts").alias("a"), F.max("ts").alias("b")).collect()[0]
    if span["a"] is None:
        return None
    return span["a"] + (span["b"] - span["a"]) * share


def anomalies(readings: DataFrame, cutoff) -> DataFrame:
    """Readings at or after ``cutoff`` that fall outside the model learned before it."""
    located = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    model = fit(located.where(F.col("ts") < F.lit(cutoff)))
    scored = score(located.where(F.col("ts") >= F.lit(cutoff)), model)
    return scored.where("anomaly").select(
        "partition", "offset", "ts", "lat", "lon", "mq7", "mq135",
        "mean_mq7", "std_mq7", "z_mq7", "mean_mq135", "std_mq135", "z_mq135")
