"""Access to the job's tables, stored as Parquet under one folder.

Each table is ``<tables_dir>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so that filters and column selection reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG = "air_quality_log"
GAZETTEER = "gazetteer"
SAMPLES = "sensor_samples"
STORE = "stored_readings"
LISTING = "offset_listing"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    A table stored as a few large row groups scans in a few tasks, which would
    leave the CPU-heavy parse that follows on a few cores.  Large tables have
    many splits and are returned unchanged.  Filters and column selection are
    still pushed beneath the round-robin shuffle into the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic log: Kafka envelopes (key, value, topic, partition, offset, timestamp, timestampType)."""
    return spread(read_table(spark, tables_dir, LOG))


def read_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GAZETTEER)


def read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, SAMPLES))


def read_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, STORE))


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING)
