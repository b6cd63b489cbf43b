"""Reports and alerts for people in a city: exposure, forecasts and throttled alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstream.operators.alerts import alert_messages, throttled_alerts
from airstream.operators.exposure import city_levels, daily_forecasts, hourly_levels, peak_running_means
from airstream.operators.geo import places
from airstream.operators.readings import flat_readings
from airstream.schemas import TOPIC_ALERTS
from airstream.session import prefer_jit_sized_code, run_folder, written
from airstream.sources.tables import read_gazetteer, read_log
from airstream.sources.topic import publish

FORECASTS_FROM = "2026-03-23"


def daily_peak_8h_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claimed city and day, the highest eight-hour running mean of each sensor."""
    return peak_running_means(flat_readings(read_log(spark, tables_dir)))


def city_level_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claimed city's mean levels for the coming day, forecast from its days before."""
    return daily_forecasts(flat_readings(read_log(spark, tables_dir)), FORECASTS_FROM)


def hourly_station_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's levels as a regular hourly series with short gaps filled."""
    return hourly_levels(flat_readings(read_log(spark, tables_dir)))


def interpolated_city_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily levels at every gazetteer place, from all stations within 50 km."""
    prefer_jit_sized_code(spark)
    return city_levels(flat_readings(read_log(spark, tables_dir)), places(read_gazetteer(spark, tables_dir)))


def throttled_danger_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish at most one alert per city and hour, with the readings it stands for; return the alerts."""
    alerts = written(throttled_alerts(flat_readings(read_log(spark, tables_dir))), "alerts")
    publish(alert_messages(alerts), TOPIC_ALERTS, {"format": "parquet", "path": f"{run_folder(spark, 'throttled_alerts')}/topic"})
    return alerts
