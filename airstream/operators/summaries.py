"""Aggregate reports over flat readings.

All of them are hash aggregations with map-side partial aggregation, so a hot
key (one station holds about a tenth of the readings) is combined inside each
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstream.functions import levels as L
from airstream.functions.timecols import utc_day, utc_hour
from airstream.session import written

SENSORS = {"mq7": "MQ-7", "mq135": "MQ-135"}

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate far inside a 5-10% error budget at about 16 KB of state per group.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10000
# Ten times the sketch's error on both sides surely holds the exact percentile.
BRACKET_SHARE = 10 / QUANTILE_ACCURACY


def level_stats(readings: DataFrame, by: str = "nearest_city") -> DataFrame:
    """Count, mean, min, max and sample standard deviation of each level, NaN and null left out."""
    aggs = []
    for s in SENSORS:
        u = L.usable_level(s)
        aggs += [F.count(u).alias(f"n_{s}"), F.avg(u).alias(f"mean_{s}"), F.min(u).alias(f"min_{s}"),
                 F.max(u).alias(f"max_{s}"), F.stddev_samp(u).alias(f"std_{s}")]
    return readings.groupBy(by).agg(*aggs)


def level_quantiles(readings: DataFrame, by: str = "nearest_city") -> DataFrame:
    """Approximate median and 95th percentile of each level per group."""
    aggs = [F.percentile_approx(L.usable_level(s), [0.5, 0.95], QUANTILE_ACCURACY).alias(s)
            for s in SENSORS]
    q = readings.groupBy(by).agg(*aggs)
    return q.select(by, *[F.get(F.col(s), i).alias(f"p{p}_{s}")
                          for s in SENSORS for i, p in ((0, 50), (1, 95))])


def exact_percentiles(values: DataFrame, by: str, value: str, percents: tuple[int, ...]) -> DataFrame:
    """Per group: ``percentiles``, the smallest values that at least so many percent of its values do not exceed.

    A quantile sketch brackets each percentile first.  Values below a bracket
    are only counted, and those above it left out, so that of a group of any
    size about a fifth of a percent is ranked together.  Values must not be
    null or NaN.  ``values`` is read twice.
    """
    around = [min(max(p / 100 + side * BRACKET_SHARE, 0.0), 1.0) for p in percents for side in (-1, 1)]
    # Written, so that the optimizer knows whether it is small enough to be broadcast: then no group is sent to one task.
    brackets = written(values.groupBy(by).agg(
        F.count(F.lit(1)).alias("size"), F.percentile_approx(value, around, QUANTILE_ACCURACY).alias("around")), "brackets")
    each = F.array(*[F.struct(F.lit(p).alias("percent"), F.get("around", 2 * i).alias("low"), F.get("around", 2 * i + 1).alias("high"))
                     for i, p in enumerate(percents)])
    near = (values.select(by, F.col(value).alias("value")).join(brackets, by).select(by, "size", "value", F.inline(each))
            .where("value <= high").withColumn("value", F.when(F.col("value") >= F.col("low"), F.col("value"))))
    # The null that stands for all values below the bracket comes first.
    counted = near.groupBy(by, "size", "percent", "value").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(by, "percent").orderBy("value"))
    reached = counted.withColumn("up_to", up_to).where(100 * F.col("up_to") >= F.col("percent") * F.col("size"))
    return reached.groupBy(by).agg(F.array(*[F.min(F.when(F.col("percent") == p, F.col("value"))) for p in percents]).alias("percentiles"))


def approx_distinct_locations(rows: DataFrame, by: str | object) -> DataFrame:
    """Estimated number of distinct non-null location arrays per group."""
    return rows.groupBy(by).agg(
        F.approx_count_distinct("location", DISTINCT_RSD).cast("long").alias("locations"))


def location_counts(readings: DataFrame) -> DataFrame:
    """Readings and dangerous readings per (lat, lon) of located readings."""
    return (readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy("lat", "lon")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("dangerous"), 1)).alias("dangerous")))


def top_ranked(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first n rows by ``order`` with a unique 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of n rows per partition, so no full sort or single-task shuffle happens.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_locations_by_readings(readings: DataFrame, n: int = 20) -> DataFrame:
    counts = location_counts(readings)
    order = [F.col("readings").desc(), F.col("lat").asc(), F.col("lon").asc()]
    return top_ranked(counts, n, order).select("rank", "lat", "lon", "readings")


def top_dangerous_locations(readings: DataFrame, n: int = 10) -> DataFrame:
    counts = location_counts(readings)
    order = [F.col("dangerous").desc(), F.col("lat").asc(), F.col("lon").asc()]
    return top_ranked(counts, n, order).select("rank", "lat", "lon", "dangerous", "readings")


def heavy_hitter_locations(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all located readings, with their counts.

    Counts are exact: a partial (map-side) count per location, then a filter
    against the total, which is one more aggregate of the same counts.
    """
    counts = location_counts(readings).select("lat", "lon", "readings")
    total = counts.agg(F.sum("readings").alias("n"))
    return (counts.crossJoin(total)
            .where(F.col("readings") >= F.lit(share) * F.col("n"))
            .select("lat", "lon", "readings"))


def band_summary(readings: DataFrame) -> DataFrame:
    return (readings.withColumn("band", L.distance_band("distance_km"))
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("dangerous"), 1)).alias("dangerous"),
                 F.avg(L.usable_level("mq7")).alias("mean_mq7"),
                 F.avg(L.usable_level("mq135")).alias("mean_mq135")))


def with_baselines(readings: DataFrame, distance: str = "distance_km") -> DataFrame:
    return readings.withColumns({
        "base_mq7": L.baseline_level(distance, "mq7"),
        "base_mq135": L.baseline_level(distance, "mq135"),
    })


def baseline_deviations(readings: DataFrame, distance: str = "distance_km") -> DataFrame:
    """Readings where a level is NaN or strays more than the limit from its baseline."""
    b = with_baselines(readings.where(F.col(distance).isNotNull()), distance)
    return (b.where(L.strays("mq7", "base_mq7") | L.strays("mq135", "base_mq135"))
            .withColumns({"dev_mq7": L.deviation("mq7", "base_mq7"),
                          "dev_mq135": L.deviation("mq135", "base_mq135")}))


def sensor_agreement(readings: DataFrame) -> DataFrame:
    return (readings.select(L.sensor_state("mq7", L.DANGER_MQ7).alias("mq7_state"),
                            L.sensor_state("mq135", L.DANGER_MQ135).alias("mq135_state"))
            .groupBy("mq7_state", "mq135_state").agg(F.count(F.lit(1)).alias("readings")))


def level_histogram(readings: DataFrame, width: float = 5.0) -> DataFrame:
    """Readings per sensor and bucket [bucket_low, bucket_low + width)."""
    pairs = F.array(*[F.struct(F.lit(name).alias("sensor"), F.col(c).alias("level"))
                      for c, name in SENSORS.items()])
    lv = F.col("p.level")
    w = F.lit(float(width))
    return (readings.select(F.explode(pairs).alias("p"))
            .where(lv.isNotNull() & ~F.isnan(lv))
            # A level beyond the range of floor's whole numbers is its own bucket, as it has no fraction.
            .select(F.col("p.sensor").alias("sensor"),
                    F.when(F.abs(lv / w) < F.lit(2.0 ** 62), F.floor(lv / w).cast("double") * w).otherwise(lv).alias("bucket_low"))
            .groupBy("sensor", "bucket_low").agg(F.count(F.lit(1)).alias("readings")))


def hourly_counts(readings: DataFrame) -> DataFrame:
    """Messages, dangerous readings and malformed payloads per UTC hour.

    Expects a boolean ``malformed`` column computed from the raw value.
    """
    return (readings.groupBy(utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("dangerous"), 1)).alias("dangerous"),
                 F.count(F.when(F.col("malformed"), 1)).alias("malformed")))


def danger_counts(readings: DataFrame, by: list) -> DataFrame:
    return readings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("dangerous"), 1)).alias("dangerous"))


def with_share(df: DataFrame) -> DataFrame:
    return df.withColumn("share", F.col("dangerous").cast("double") / F.col("readings").cast("double"))


def city_danger_ranking(readings: DataFrame) -> DataFrame:
    """Dense rank of claimed cities by dangerous readings (rank 1 = most).

    The window runs over the per-city counts, one row per distinct city name.
    """
    counts = danger_counts(readings.where(F.col("nearest_city").isNotNull()), ["nearest_city"])
    return counts.select("nearest_city", "dangerous",
                         F.dense_rank().over(Window.orderBy(F.col("dangerous").desc())).cast("int").alias("rank"))


def first_dangerous(readings: DataFrame) -> DataFrame:
    """Per claimed city, its earliest dangerous reading (ties: partition, then offset)."""
    first = (readings.where(F.col("dangerous") & F.col("nearest_city").isNotNull())
             .groupBy("nearest_city")
             .agg(F.min(F.struct("ts", "partition", "offset", "mq7", "mq135")).alias("f")))
    return first.select("nearest_city", "f.ts", "f.partition", "f.offset", "f.mq7", "f.mq135")


def grid_cells(readings: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Readings, dangerous readings and mean levels per grid cell of 1/cells_per_degree degrees.

    NaN coordinates are left out.  Coordinates too large for a cell number,
    infinite ones among them, fall into the outermost cell on their side.
    """
    k = F.lit(float(cells_per_degree))

    def cell(degrees: str):
        number = F.greatest(F.least(F.col(degrees) * k, F.lit(2.0 ** 31 - 1)), F.lit(-2.0 ** 31))
        return F.floor(number).cast("int")

    numbers = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    cells = readings.where(numbers).withColumns({"cell_lat": cell("lat"), "cell_lon": cell("lon")})
    return (cells.groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("dangerous"), 1)).alias("dangerous"),
                 F.avg(L.usable_level("mq7")).alias("mean_mq7"),
                 F.avg(L.usable_level("mq135")).alias("mean_mq135")))


def daily_city_summary(readings: DataFrame) -> DataFrame:
    """Per UTC day and claimed city: readings, dangerous, share and the previous day's share."""
    daily = with_share(danger_counts(readings.withColumn("day", utc_day("ts")), ["day", "nearest_city"]))
    w = Window.partitionBy("nearest_city").orderBy("day")
    prev_day, prev_share = F.lag("day").over(w), F.lag("share").over(w)
    return daily.withColumn(
        "prev_share", F.when(prev_day == F.date_sub(F.col("day"), 1), prev_share))


def dangerous_locations(readings: DataFrame) -> DataFrame:
    """Distinct location arrays of dangerous readings, with count and first and last time."""
    return (readings.where(F.col("dangerous")).groupBy("location")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def danger_under_limits(readings: DataFrame, limits: list[tuple[float, float]]) -> DataFrame:
    """How many readings, locations and cities would be dangerous under each pair of limits (MQ-7, MQ-135).

    One row per pair; ``share`` is that of all readings, null without any.
    """
    pairs = readings.sparkSession.createDataFrame([(float(a), float(b)) for a, b in limits], "limit_mq7 double, limit_mq135 double")
    under = F.explode(F.array(*[F.struct(F.lit(float(a)).alias("limit_mq7"), F.lit(float(b)).alias("limit_mq135")) for a, b in limits]))
    judged = readings.select("location", "nearest_city", "mq7", "mq135", under.alias("l")).select(
        "l.*", "location", "nearest_city", L.dangerous("mq7", "mq135", F.col("l.limit_mq7"), F.col("l.limit_mq135")).alias("hot"))
    counts = judged.groupBy("limit_mq7", "limit_mq135").agg(
        F.count(F.lit(1)).alias("all"), F.count(F.when(F.col("hot"), 1)).alias("dangerous"),
        F.count_distinct(F.when(F.col("hot"), F.col("location"))).alias("locations"),
        F.count_distinct(F.when(F.col("hot"), F.col("nearest_city"))).alias("cities"))
    zero = F.lit(0).cast("long")
    return pairs.join(counts, ["limit_mq7", "limit_mq135"], "left").select(
        "limit_mq7", "limit_mq135", F.coalesce("dangerous", zero).alias("dangerous"), (F.col("dangerous") / F.col("all")).alias("share"),
        F.coalesce("locations", zero).alias("locations"), F.coalesce("cities", zero).alias("cities"))
