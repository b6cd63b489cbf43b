"""What people and neighbouring stations are exposed to: running means, neighbours' levels and forecasts.

Every report first reduces the readings to one row per hour or day and city (or
location), combined before the shuffle, so that its windows grow with time and
places but not with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstream.functions.geodesic import valid_position
from airstream.functions.levels import usable_level
from airstream.functions.timecols import time_bucket, utc_day
from airstream.operators.geo import places_within
from airstream.operators.sequences import with_previous
from airstream.session import written

SENSORS = {"mq7": "MQ-7", "mq135": "MQ-135"}
EIGHT_HOURS = 8
# Slices for the levels at the edges of hours, at most two an hour.
YEAR_SECONDS = 366 * 86400
NEIGHBOUR_LIMIT = 10.0
# Days that a forecast may look back, besides all of them.
MEMORY_DAYS = (28, 14, 7, 3)


def finite(value: str) -> Column:
    """The value, or null when it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), F.col(value))


def peak_running_means(readings: DataFrame, hours: int = EIGHT_HOURS) -> DataFrame:
    """Per UTC day and claimed city, the highest running mean of each sensor's hourly means.

    A running mean ends with an hour that has a mean and covers the hours with
    one among the last ``hours``, across midnight.  Null where the sensor has no level that day.
    """
    hour = time_bucket("ts", 3600)
    hourly = (readings.where(F.col("nearest_city").isNotNull()).groupBy("nearest_city", hour.alias("hour"))
              .agg(*[F.avg(usable_level(s)).alias(s) for s in SENSORS])
              .where(F.coalesce(*SENSORS).isNotNull()))
    last = Window.partitionBy("nearest_city").orderBy("hour").rangeBetween(1 - hours, 0)
    running = hourly.select("nearest_city", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"),
                            *[F.when(F.col(s).isNotNull(), F.avg(s).over(last)).alias(s) for s in SENSORS])
    return running.groupBy("day", "nearest_city").agg(*[F.max(s).alias(f"peak_{s}") for s in SENSORS])


def neighbour_outliers(readings: DataFrame, limit: float = NEIGHBOUR_LIMIT) -> DataFrame:
    """Locations whose daily mean level is more than ``limit`` from the mean of the others in their 0.1-degree cell.

    The others' mean comes from the cell's total less the location's own mean, so no pairs are formed.
    """
    placed = readings.where(finite("lat").isNotNull() & finite("lon").isNotNull())
    means = (placed.groupBy(utc_day("ts").alias("day"), "lat", "lon").agg(*[F.avg(finite(s)).alias(s) for s in SENSORS])
             .withColumns({"cell_lat": F.floor(F.col("lat") * 10), "cell_lon": F.floor(F.col("lon") * 10)}))
    cell = ["day", "cell_lat", "cell_lon"]
    totals = means.groupBy(*cell).agg(*[f(s).alias(f"{name}_{s}") for s in SENSORS for name, f in (("sum", F.sum), ("n", F.count))])

    def near(s: str) -> Column:
        own = F.coalesce(F.col(s), F.lit(0.0))
        others = F.col(f"n_{s}") - F.col(s).isNotNull().cast("int")
        return F.when(others > 0, (F.col(f"sum_{s}") - own) / others)

    joined = means.join(totals, cell).withColumns({f"near_{s}": near(s) for s in SENSORS})
    far = [F.coalesce(F.abs(F.col(s) - F.col(f"near_{s}")) > limit, F.lit(False)) for s in SENSORS]
    return joined.where(far[0] | far[1]).select("day", "lat", "lon", "mq7", "near_mq7", "mq135", "near_mq135")


def daily_forecasts(readings: DataFrame, first_day: str) -> DataFrame:
    """Each city's mean level per sensor and day from ``first_day`` on, with a forecast made from earlier days only.

    A forecast is the city's mean level over some days before.  How many is
    learned too: every day takes the memory whose forecasts, over all cities,
    have been off least so far.  Cities without a level before ``first_day`` are left out.
    """
    level = F.explode(F.array(*[F.struct(F.lit(name).alias("sensor"), finite(s).alias("level")) for s, name in SENSORS.items()]))
    daily = (readings.where(F.col("nearest_city").isNotNull()).select("nearest_city", utc_day("ts").alias("day"), level.alias("of"))
             .where(F.col("of.level").isNotNull()).groupBy("nearest_city", "of.sensor", "day")
             .agg(F.sum("of.level").alias("total"), F.count(F.lit(1)).alias("n"))
             .withColumns({"actual": F.col("total") / F.col("n"), "number": F.unix_date("day")}))
    city = Window.partitionBy("nearest_city", "sensor").orderBy("number")

    def mean(days: int | None) -> Column:
        before = city.rangeBetween(-days if days else Window.unboundedPreceding, -1)
        return F.sum("total").over(before) / F.sum("n").over(before)

    made = daily.select("nearest_city", "sensor", "day", "actual", F.array(mean(None), *map(mean, MEMORY_DAYS)).alias("means"),
                        F.min("day").over(city.rowsBetween(Window.unboundedPreceding, 0)).alias("since"))
    made = made.withColumn("means", F.transform("means", lambda m: F.coalesce(m, F.get("means", F.lit(0)))))
    errors = (made.groupBy("sensor", "day")
              .agg(*[F.sum(F.abs(F.get("means", F.lit(i)) - F.col("actual"))).alias(f"off_{i}") for i in range(len(MEMORY_DAYS) + 1)]))
    so_far = Window.partitionBy("sensor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sensor and day; before any forecast could be judged, the mean over all days is taken.
    totals = F.array(*[F.coalesce(F.sum(f"off_{i}").over(so_far), F.lit(0.0)) for i in range(len(MEMORY_DAYS) + 1)])
    chosen = errors.select("sensor", "day", totals.alias("off")).select(
        "sensor", "day", (F.array_position("off", F.array_min("off")) - 1).cast("int").alias("memory"))
    start = F.lit(first_day).cast("date")
    return (made.where((F.col("day") >= start) & (F.col("since") < start)).join(chosen, ["sensor", "day"])
            .select("nearest_city", "sensor", "day", "actual", F.get("means", F.col("memory")).alias("forecast")))


def hourly_levels(readings: DataFrame, hours: int = 6) -> DataFrame:
    """A regular hourly series per location: the level at each full hour, on the line between its neighbours in time.

    Gaps of more than ``hours`` stay open, and nothing is carried beyond the
    first and last level.  Levels at one time are averaged first.
    """
    sensor = F.explode(F.array(*[F.struct(F.lit(s).alias("sensor"), finite(s).alias("level")) for s in SENSORS])).alias("of")
    levels = (readings.where(finite("lat").isNotNull() & finite("lon").isNotNull())
              .select("lat", "lon", time_bucket("ts", 3600).alias("hour_number"), "ts", sensor)
              .where(F.col("of.level").isNotNull()).select("lat", "lon", "hour_number", "of.sensor", "ts", "of.level"))
    # Only an hour's first and last level are next to a full hour.  One shuffle and one sort serve both windows.
    hour = ["lat", "lon", "hour_number", "sensor"]
    in_order = Window.partitionBy(*hour).orderBy("ts")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = (levels.withColumns({"first": F.min("ts").over(whole), "last": F.max("ts").over(whole), "before": F.lag("ts").over(in_order)})
            .where("ts = first or ts = last").withColumn("level", F.avg("level").over(Window.partitionBy(*hour, "ts")))
            .where("before is null or before < ts"))
    edges = written(ends.select("lat", "lon", "sensor", "ts", "level"), "hour_edges")
    steps = with_previous(edges, ["lat", "lon", "sensor"], ["ts"], time_bucket("ts", YEAR_SECONDS), ["ts", "level"])
    micros = 3_600_000_000
    now, before = F.unix_micros("ts"), F.unix_micros("prev_ts")
    last = F.floor(now / micros)
    # Full hours after the last level up to this one; after a long gap only this one's own time can be one.
    near = F.coalesce(now - before <= hours * micros, F.lit(False))
    first = F.when(near, F.floor(before / micros) + 1).otherwise(F.when(now % micros == 0, last))
    at = F.col("number") * micros
    value = (F.when(at == now, F.col("level"))
             .otherwise(F.col("prev_level") + (F.col("level") - F.col("prev_level")) * ((at - before) / (now - before))))
    return (steps.where(first <= last).withColumn("number", F.explode(F.sequence(first, last)))
            .groupBy("lat", "lon", F.timestamp_micros(at).alias("hour"))
            .agg(*[F.max(F.when(F.col("sensor") == s, value)).alias(s) for s in SENSORS]))


def city_levels(readings: DataFrame, cities: DataFrame, reach_km: float = 50.0) -> DataFrame:
    """Per day and place, the mean of the daily levels of all locations within reach, each weighing 1 / max(km, 1)^2.

    Columns: day, city_ord, city, locations, mq7, mq135.
    """
    placed = readings.where(valid_position("lat", "lon") & (F.abs("lon") <= 180))
    daily = written(placed.groupBy(utc_day("ts").alias("day"), "lat", "lon").agg(*[F.avg(finite(s)).alias(s) for s in SENSORS])
                    .where(F.coalesce(*SENSORS).isNotNull()), "daily_levels")
    near = places_within(daily.select("lat", "lon").distinct(), cities, reach_km)
    weighed = daily.join(near, ["lat", "lon"]).withColumn("weight", 1 / F.pow(F.greatest("km", F.lit(1.0)), 2))

    def mean(s: str) -> Column:
        return F.sum(F.col(s) * F.col("weight")) / F.sum(F.when(F.col(s).isNotNull(), F.col("weight")))

    return weighed.groupBy("day", "city_ord", "city").agg(F.count(F.lit(1)).alias("locations"), *[mean(s).alias(s) for s in SENSORS])
