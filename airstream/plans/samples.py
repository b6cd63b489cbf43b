"""Jobs over the flat sensor samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.operators import samples as SA
from airstream.session import run_folder
from airstream.sources.tables import read_samples


def deduplicated_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The samples written with each sample_id once; returns the written table."""
    out = run_folder(spark, "deduplicated_samples")
    SA.one_per_sample(read_samples(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantined_samples(samples: DataFrame) -> DataFrame:
    return (SA.one_per_sample(samples).select("sample_id", SA.sample_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def sample_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples that cannot be enriched or judged, with the first failing reason; written then returned."""
    out = run_folder(spark, "sample_quarantine")
    quarantined_samples(read_samples(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# The same outputs stated in SQL (DuckDB dialect); the tests compare them with the Spark plans.

DEDUPLICATED_SAMPLES_SQL = """
SELECT DISTINCT sample_id, lat, lon, mq7, mq135 FROM sensor_samples
"""

SAMPLE_QUARANTINE_SQL = """
WITH s AS (SELECT DISTINCT sample_id, lat, lon, mq7, mq135 FROM sensor_samples)
SELECT sample_id, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'null_coordinate'
    WHEN isnan(lat) OR isnan(lon) OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_coordinate'
    WHEN mq7 IS NULL OR mq135 IS NULL THEN 'missing_level'
    WHEN isnan(mq7) OR isnan(mq135) THEN 'nan_level' END AS reason
FROM s WHERE reason IS NOT NULL
"""
