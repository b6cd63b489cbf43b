"""Reports over the readings carried by the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.functions import payload as P
from airstream.functions.timecols import utc_day, utc_hour
from airstream.operators import readings as R
from airstream.operators import summaries as S
from airstream.operators.fields import field_profile
from airstream.session import run_folder
from airstream.sources.tables import read_log


def _readings(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return R.flat_readings(read_log(spark, tables_dir), **kw)


def city_level_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claimed city: count, mean, min, max and sample std of each level."""
    return S.level_stats(_readings(spark, tables_dir))


def level_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claimed city: approximate median and 95th percentile of each level."""
    return S.level_quantiles(_readings(spark, tables_dir))


def approx_distinct_locations_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claimed city: estimated number of distinct reporting locations."""
    rows = R.flat_readings(read_log(spark, tables_dir), topic=None, dedup=False)
    return S.approx_distinct_locations(rows, "nearest_city")


def approx_hourly_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: estimated number of distinct reporting locations."""
    rows = R.flat_readings(read_log(spark, tables_dir), topic=None, dedup=False)
    return S.approx_distinct_locations(rows, utc_hour("ts").alias("hour"))


def top_locations_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 locations with the most readings."""
    return S.top_locations_by_readings(_readings(spark, tables_dir), 20)


def top_dangerous_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 locations with the most dangerous readings."""
    return S.top_dangerous_locations(_readings(spark, tables_dir), 10)


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations holding at least 1% of all located readings."""
    return S.heavy_hitter_locations(_readings(spark, tables_dir), 0.01)


def distance_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, dangerous readings and mean levels per claimed distance band."""
    return S.band_summary(_readings(spark, tables_dir))


def baseline_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's expected levels from its claimed distance band."""
    return S.with_baselines(_readings(spark, tables_dir)).select(
        "partition", "offset", "distance_km", "base_mq7", "base_mq135")


def baseline_deviation_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose level strays more than 5 from its band's expected level."""
    return S.baseline_deviations(_readings(spark, tables_dir)).select(
        "partition", "offset", "distance_km", "mq7", "mq135", "dev_mq7", "dev_mq135")


def sensor_agreement_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-count of the two sensors' states against the danger threshold."""
    return S.sensor_agreement(_readings(spark, tables_dir))


def level_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of each sensor's levels in buckets of width 5."""
    return S.level_histogram(_readings(spark, tables_dir), 5.0)


def hourly_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: records, dangerous readings and malformed payloads."""
    rows = _readings(spark, tables_dir, derived={"malformed": P.malformed_given_reading("value", "reading")})
    return S.hourly_counts(rows)


def city_danger_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed cities ranked densely by their dangerous readings."""
    return S.city_danger_ranking(_readings(spark, tables_dir))


def first_dangerous_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claimed city's first dangerous reading in time."""
    return S.first_dangerous(_readings(spark, tables_dir))


def grid_cell_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, dangerous readings and mean levels per 0.1 degree cell."""
    return S.grid_cells(_readings(spark, tables_dir), 10)


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and claimed city: counts, dangerous share and the previous day's share."""
    return S.daily_city_summary(_readings(spark, tables_dir)).select(
        "day", "nearest_city", "readings", "dangerous", "share", "prev_share")


def dangerous_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claimed city: readings, dangerous readings and their share."""
    return S.with_share(S.danger_counts(_readings(spark, tables_dir), ["nearest_city"]))


def distinct_dangerous_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location with dangerous readings, with count and first and last time."""
    return S.dangerous_locations(_readings(spark, tables_dir))


def typed_readings(log: DataFrame) -> DataFrame:
    """One typed row per record with a validity flag; invalid records keep their raw text.

    The raw text is attached before the de-duplicating shuffle only for
    invalid records, so valid payloads are not shuffled.
    """
    f = P.reading_fields("reading")
    valid = F.coalesce(f["lat"].isNotNull() & f["lon"].isNotNull()
                       & f["mq7"].isNotNull() & f["mq135"].isNotNull(), F.lit(False))
    return R.flat_readings(log, derived={
        "valid": valid, "raw": F.when(~valid, P.payload_text("value"))})


TYPED_COLUMNS = ["partition", "offset", "ts", "lat", "lon", "mq7", "mq135",
                 "nearest_city", "distance_km", "valid"]
TYPED_SCHEMA = ("partition int, offset bigint, ts timestamp, lat double, lon double, mq7 double, mq135 double, "
                "nearest_city string, distance_km double, valid boolean, raw string, day date")


def write_typed_readings(log: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed table and the quarantine of invalid records (raw text kept).

    Both tables are partitioned by UTC day.  The log is parsed once: the first
    write keeps the raw text of invalid records beside them, and the
    quarantine is read from there.
    """
    # Rebalancing by day lets adaptive execution size the files of each day
    # partition: a large day is split over several tasks, small ones merged.
    typed = typed_readings(log).withColumn("day", utc_day("ts")).hint("rebalance", "day")
    table, quarantine = f"{out_dir}/readings", f"{out_dir}/quarantine"
    typed.select(*TYPED_COLUMNS, "raw", "day").write.mode("overwrite").partitionBy("day").parquet(table)
    (log.sparkSession.read.schema(TYPED_SCHEMA).parquet(table).where("not valid")
     .select("partition", "offset", "ts", "raw", "day")
     .write.mode("overwrite").partitionBy("day").parquet(quarantine))
    return table, quarantine


def readings_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed readings table and its quarantine; return the table as written."""
    table, _ = write_typed_readings(read_log(spark, tables_dir), run_folder(spark, "readings_typed_table"))
    return spark.read.schema(TYPED_SCHEMA).parquet(table).select(*TYPED_COLUMNS)


def quarantined_payloads(log: DataFrame) -> DataFrame:
    """Records of the topic with their first failing check (null when the record passes)."""
    parsed = P.with_reading(R.topic_rows(log).select("partition", "offset", "value"))
    reason = P.reason_given_reading("value", "reading")
    # Raw text is attached before the de-duplicating shuffle only to failing records.
    return R.one_per_record(parsed.select(
        "partition", "offset", reason.alias("reason"),
        F.when(reason.isNotNull(), P.payload_text("value")).alias("raw")))


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload cannot yield a complete reading, with the first failing reason."""
    return quarantined_payloads(read_log(spark, tables_dir)).where(F.col("reason").isNotNull())


def parse_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per quarantine reason (``ok`` for passing records) and their share."""
    parsed = P.with_reading(R.topic_rows(read_log(spark, tables_dir)).select("partition", "offset", "value"))
    rows = R.one_per_record(parsed.select(
        "partition", "offset", F.coalesce(P.reason_given_reading("value", "reading"), F.lit("ok")).alias("reason")))
    counts = rows.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return counts.withColumn("share", F.col("records") / total)


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that payloads really carry, by path and type, so that changes in what producers send are noticed."""
    return field_profile(read_log(spark, tables_dir))


EXPORT_COLUMNS = ["day", "partition", "offset", "lat", "lon", "mq7", "mq135", "nearest_city", "distance_km"]
EXPORT_SCHEMA = ("partition int, offset bigint, lat double, lon double, mq7 double, mq135 double, "
                 "nearest_city string, distance_km double, day date")


def export_dangerous(log: DataFrame, out_dir: str) -> None:
    """Write every dangerous row of the log (repeats kept) to a folder partitioned by day.

    A rerun replaces the folder.
    """
    rows = R.filter_dangerous(R.flat_readings(log, topic=None, dedup=False))
    (rows.withColumn("day", utc_day("ts")).select(*EXPORT_COLUMNS).hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(out_dir))


def dangerous_readings_batch_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up export of all dangerous readings; returns the folder as written."""
    out = run_folder(spark, "dangerous_export")
    export_dangerous(read_log(spark, tables_dir), out)
    return spark.read.schema(EXPORT_SCHEMA).parquet(out).select(*EXPORT_COLUMNS)


def dangerous_messages(log: DataFrame) -> DataFrame:
    """Every dangerous message (repeats kept) as ``key, value``: location text and reading JSON."""
    from airstream.functions.levels import dangerous
    from airstream.operators.publish import keyed_by_location
    parsed = P.with_reading(log.select("value"))
    hot = parsed.where(dangerous(F.col("reading")["MQ-7"]["pollution_level"],
                                 F.col("reading")["MQ-135"]["pollution_level"]))
    return keyed_by_location(hot)


def dangerous_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the main job: dangerous messages keyed by location."""
    return dangerous_messages(read_log(spark, tables_dir))


# The standing limits, and the levels expected far from and near a city.
CANDIDATE_LIMITS = [(5.0, 5.0), (10.0, 20.0), (100.0, 200.0)]


def danger_limit_comparison(spark: SparkSession, tables_dir: str,
                            limits: list[tuple[float, float]] | None = None) -> DataFrame:
    """What each candidate pair of danger limits would raise an alarm for."""
    return S.danger_under_limits(R.flat_readings(read_log(spark, tables_dir)), limits or CANDIDATE_LIMITS)
