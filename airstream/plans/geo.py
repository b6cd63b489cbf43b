"""Reports that match readings and samples to the gazetteer by geodesic distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.functions.geodesic import valid_position
from airstream.operators import geo as G
from airstream.operators import readings as R
from airstream.operators import samples as SA
from airstream.operators import summaries as S
from airstream.operators.publish import assemble_reading, to_json_bare_non_finite, READING_NUMERIC_KEYS
from airstream.schemas import TOPIC_READINGS
from airstream.session import prefer_jit_sized_code, run_folder, written
from airstream.sources.tables import read_gazetteer, read_log, read_samples

# A claimed distance may differ from the recomputed one by this share of it plus a constant.
CLAIM_TOLERANCE_SHARE = 0.01
CLAIM_TOLERANCE_KM = 0.01


def _cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    prefer_jit_sized_code(spark)
    return G.places(read_gazetteer(spark, tables_dir))


def gazetteer_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer entries with a null coordinate or repeating an earlier entry's name or coordinates."""
    return G.gazetteer_problems(read_gazetteer(spark, tables_dir))


def city_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geodesic distance between every pair of gazetteer entries."""
    return G.place_pairs(_cities(spark, tables_dir))


def claimed_distance_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recomputed nearest city, how far claimed distances are from the true ones.

    An error is the claimed minus the recomputed distance in km; the claimed
    city plays no part.  Percentiles are exact: the smallest error that at
    least so many percent of the city's errors do not exceed.
    """
    usable = F.abs(F.col("distance_km")) < F.lit(float("inf"))
    # Written once, as the search for the nearest city costs far more than reading its result again.
    errors = written(recomputed_readings(spark, tables_dir).where(F.col("city_ord").isNotNull() & usable)
                     .select("city_ord", "city", (F.col("distance_km") - F.col("km")).alias("error")), "claimed_distance_errors")
    ranks = S.exact_percentiles(errors, "city_ord", "error", (5, 50, 95))
    moments = errors.groupBy("city_ord", "city").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("error").alias("mean_error"), F.stddev_samp("error").alias("std_error"),
        F.min("error").alias("min_error"), F.max("error").alias("max_error"))
    return moments.join(ranks, "city_ord").select(
        "city_ord", "city", "readings", "mean_error", "std_error", "min_error",
        *[F.get("percentiles", i).alias(f"{name}_error") for i, name in enumerate(("p05", "p50", "p95"))], "max_error")


def city_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every distinct reading location to every gazetteer city."""
    rows = R.flat_readings(read_log(spark, tables_dir), topic=None, dedup=False)
    locs = rows.where(valid_position("lat", "lon", check_lon=False)).select("lat", "lon")
    locs = G.partitioned_by(locs, ["lat", "lon"]).distinct()
    return G.distances(locs, _cities(spark, tables_dir)).select("lat", "lon", "city_ord", "city", "km")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def recomputed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with its recomputed nearest city_ord, city and km."""
    readings = R.flat_readings(read_log(spark, tables_dir), partitions=_partitions(spark))
    return G.with_nearest_city(readings, _cities(spark, tables_dir))


def nearest_city_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's nearest gazetteer city and distance, recomputed from its location."""
    return recomputed_readings(spark, tables_dir).select("partition", "offset", "city_ord", "city", "km")


def claimed_city_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located readings whose claimed city or distance disagrees with the recomputed one."""
    r = R.located(recomputed_readings(spark, tables_dir))
    same_city = F.coalesce(F.col("nearest_city") == F.col("city"), F.lit(False))
    close = F.coalesce(F.abs(F.col("distance_km") - F.col("km"))
                       <= F.lit(CLAIM_TOLERANCE_SHARE) * F.col("km") + F.lit(CLAIM_TOLERANCE_KM), F.lit(False))
    return r.where(~same_city | ~close).select(
        "partition", "offset", F.col("nearest_city").alias("claimed_city"),
        F.col("distance_km").alias("claimed_km"), "city", "km")


def danger_by_recomputed_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and dangerous readings per recomputed nearest city."""
    r = R.located(recomputed_readings(spark, tables_dir)).where(F.col("city_ord").isNotNull())
    return S.with_share(S.danger_counts(r, ["city_ord", "city"]))


def _usable_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.one_per_sample(read_samples(spark, tables_dir), _partitions(spark)).where(SA.usable())


def cities_never_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer entries that are the nearest city of no usable sample."""
    g = read_gazetteer(spark, tables_dir)
    nearest = G.with_nearest_city(_usable_samples(spark, tables_dir), G.places(g))
    won = nearest.where(F.col("city_ord").isNotNull()).select("city_ord").distinct()
    return (g.join(won, "city_ord", "left_anti")
            .select("city_ord", "city", (F.col("city_lat").isNotNull() & F.col("city_lon").isNotNull()).alias("usable")))


def sample_baseline_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable samples whose level strays more than 5 from the baseline of their recomputed band."""
    nearest = G.with_nearest_city(_usable_samples(spark, tables_dir), _cities(spark, tables_dir))
    return S.baseline_deviations(nearest, distance="km").select(
        "sample_id", "km", "mq7", "mq135", "dev_mq7", "dev_mq135")


def enriched_samples(samples: DataFrame, cities: DataFrame) -> DataFrame:
    """Samples tagged with their nearest city and distance, and the nested reading as JSON."""
    n = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one = SA.one_per_sample(samples, n)
    tagged = G.with_nearest_city(one, cities, valid=SA.usable())
    reading = assemble_reading("lat", "lon", "mq7", "mq135", "city", "km")
    return tagged.select("sample_id", F.col("city").alias("nearest_city"),
                         F.col("km").alias("distance_to_city_km"),
                         to_json_bare_non_finite(reading, READING_NUMERIC_KEYS).alias("value"))


def enrich_and_publish_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag samples with their nearest city, publish each reading as JSON, return what was published."""
    from airstream.sources.topic import publish
    folder = run_folder(spark, "enrich_and_publish")
    table = f"{folder}/enriched"
    enriched_samples(read_samples(spark, tables_dir), _cities(spark, tables_dir)) \
        .write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    publish(written.select("value"), TOPIC_READINGS, {"format": "json", "path": f"{folder}/topic"})
    return written


def danger_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangerous locations grouped into hotspots of neighbours within one kilometre."""
    from airstream.operators.hotspots import hotspots
    prefer_jit_sized_code(spark)
    rows = R.filter_dangerous(R.flat_readings(read_log(spark, tables_dir), topic=None, dedup=False))
    locs = written(rows.where(valid_position("lat", "lon", check_lon=True)).select("lat", "lon").distinct(), "dangerous_locations")
    return hotspots(locs, 1.0)
