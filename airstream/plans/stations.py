"""Reports over each station's sequence of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstream.operators import readings as R
from airstream.operators import stations as ST
from airstream.operators.exposure import neighbour_outliers
from airstream.sources.tables import read_log

SILENCE_HOURS = 6.0
MIN_STREAK = 3


def consecutive_level_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every located reading, the change in each level since the location's previous reading."""
    return ST.level_changes(R.flat_readings(read_log(spark, tables_dir)))


def station_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than six hours between consecutive readings of a location."""
    return ST.silences(R.flat_readings(read_log(spark, tables_dir)), SILENCE_HOURS)


def station_activity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and claimed city, the reporting locations and the share that had been silent for over six hours."""
    return ST.activity_by_city(R.flat_readings(read_log(spark, tables_dir)), SILENCE_HOURS)


def dangerous_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least three consecutive dangerous readings at one location."""
    return ST.dangerous_runs(R.flat_readings(read_log(spark, tables_dir)), MIN_STREAK)


def station_neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect stations: locations whose daily mean level is far from that of the others around them."""
    return neighbour_outliers(R.flat_readings(read_log(spark, tables_dir)))


TRAINING_SHARE = 0.75


def level_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in the last quarter of the log's time span that fall outside their
    location's normal levels, learned from the first three quarters."""
    from airstream.operators.anomaly import anomalies, split_time
    readings = R.flat_readings(read_log(spark, tables_dir))
    cutoff = split_time(readings, TRAINING_SHARE)
    if cutoff is None:
        return anomalies(readings, "1970-01-01").limit(0)
    return anomalies(readings, cutoff)
