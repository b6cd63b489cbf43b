"""Matching positions to the gazetteer.

Each position is measured only against the places that could be nearest to it.
They are found per grid cell: a place is out of the question for a cell when
another is nearer than it could ever be, given the cell's extent.  Coarse cells
are narrowed first and hand their candidates to the finer cells inside them, so
a gazetteer of any size is compared with a few hundred coarse cells only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstream.functions.geodesic import valid_position, with_geodesic_km
from airstream.session import written

# Cell sizes in tenths of a degree, coarse to fine.
CELL_TENTHS = (100, 10, 1)
# Kilometres from a one-degree cell's centre to its farthest point, at most.
CELL_REACH_KM = 79.0
MEAN_RADIUS_KM = 6371.0088
# Ellipsoidal distances are 0.9944 to 1.0045 times those on the mean sphere.
ELLIPSOID_RATIO = 1.0045 / 0.9944


def places(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer entries with both coordinates: city_ord, city, city_lat, city_lon."""
    return (gazetteer.where(F.col("city_lat").isNotNull() & F.col("city_lon").isNotNull())
            .select("city_ord", "city", "city_lat", "city_lon"))


def sphere_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on the mean sphere."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.lit(2 * MEAN_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(tenths: int) -> list[Column]:
    """Grid cell of ``lat`` and ``lon``, in cells of so many tenths of a degree."""
    east = F.pmod(F.col("lon") + 180, F.lit(360.0))
    return [F.floor(F.floor(F.col("lat") * 10) / tenths).alias("row"), F.floor(F.floor(east * 10) / tenths).alias("column")]


def candidate_places(positions: DataFrame, cities: DataFrame) -> DataFrame:
    """For every finest cell (row, column) with positions, the places that may be nearest to some point of it."""
    candidates = None
    for tenths in CELL_TENTHS:
        cells = positions.select(*_cell(tenths)).distinct()
        if candidates is None:
            # At most a few hundred coarse cells cover the earth.
            pairs = cells.join(cities, F.lit(True))
        else:
            inner = cells.withColumns({"outer_row": F.floor(F.col("row") / 10), "outer_column": F.floor(F.col("column") / 10)})
            outer = candidates.withColumnsRenamed({"row": "outer_row", "column": "outer_column"})
            pairs = inner.join(outer, ["outer_row", "outer_column"]).drop("outer_row", "outer_column")
        size, reach = tenths / 10, CELL_REACH_KM * tenths / 10
        km = sphere_km((F.col("row") + 0.5) * size, (F.col("column") + 0.5) * size - 180, F.col("city_lat"), F.col("city_lon"))
        measured = pairs.withColumn("km", km)
        nearest = F.min("km").over(Window.partitionBy("row", "column"))
        candidates = (measured.withColumn("nearest", nearest)
                      .where(F.col("km") - reach <= (F.col("nearest") + reach) * ELLIPSOID_RATIO).drop("km", "nearest"))
    return candidates


def nearest_places(positions: DataFrame, cities: DataFrame) -> DataFrame:
    """The nearest place of every distinct position (lat, lon): city_ord, city and km, ties to the smaller city_ord."""
    finest = CELL_TENTHS[-1]
    candidates = written(candidate_places(positions, cities), "candidate_places")
    pairs = positions.select("lat", "lon", *_cell(finest)).join(candidates, ["row", "column"])
    measured = with_geodesic_km(pairs, "lat", "lon", "city_lat", "city_lon", "km").where(F.col("km").isNotNull())
    return (measured.groupBy("lat", "lon").agg(F.min(F.struct("km", "city_ord", "city")).alias("best"))
            .select("lat", "lon", "best.city_ord", "best.city", "best.km"))


def with_nearest_city(points: DataFrame, cities: DataFrame, valid: Column | None = None) -> DataFrame:
    """Add city_ord, city and km of the nearest place to every row of ``points``, by its ``lat`` and ``lon``.

    Ties in distance go to the smaller city_ord.  Rows whose position is not
    ``valid`` (default: finite, latitude within [-90, 90]) keep null city_ord,
    city and km.  ``points`` is computed once and written; each distinct
    position is matched once, however many rows share it.
    """
    ok = valid if valid is not None else valid_position("lat", "lon", check_lon=False)
    points = written(points.withColumn("__ok", ok), "points")
    positions = written(points.where("__ok").select("lat", "lon").distinct(), "positions")
    best = nearest_places(positions, cities).withColumn("__ok", F.lit(True))
    return points.join(best, ["lat", "lon", "__ok"], "left").select(
        *[c for c in points.columns if c != "__ok"], "city_ord", "city", "km")


def places_within(positions: DataFrame, cities: DataFrame, reach_km: float) -> DataFrame:
    """Every pair of a distinct position (lat, lon) and a place at most ``reach_km`` apart: city_ord, city, km.

    Each place is filed under the one-degree cells that its reach can touch, and
    meets only the positions in them.
    """
    reach = reach_km * ELLIPSOID_RATIO / MEAN_RADIUS_KM
    rows = F.sequence(F.floor(F.col("city_lat") - F.lit(math.degrees(reach))), F.floor(F.col("city_lat") + F.lit(math.degrees(reach))))
    # Towards the poles the reach covers more degrees of longitude, and in the end all of them.
    highest = F.least(F.abs("city_lat") + F.lit(math.degrees(reach)), F.lit(90.0))
    wide = F.lit(math.sin(reach)) / F.cos(F.radians(highest))
    degrees = F.when(wide < 1, F.degrees(F.asin(F.least(wide, F.lit(1.0))))).otherwise(F.lit(180.0))
    east = F.col("city_lon") + 180
    columns = F.sequence(F.floor(east - F.least(degrees, F.lit(179.5))), F.floor(east + F.least(degrees, F.lit(179.5))))
    filed = cities.withColumn("row", F.explode(rows)).withColumn("column", F.explode(F.array_distinct(F.transform(
        columns, lambda c: F.pmod(c, F.lit(360).cast("long"))))))
    at = positions.select("lat", "lon", F.floor("lat").alias("row"), F.pmod(F.floor(F.col("lon") + 180), F.lit(360).cast("long")).alias("column"))
    near = at.join(filed, ["row", "column"]).where(sphere_km(F.col("lat"), F.col("lon"), F.col("city_lat"), F.col("city_lon"))
                                                   <= reach_km * ELLIPSOID_RATIO)
    return (with_geodesic_km(near, "lat", "lon", "city_lat", "city_lon", "km").where(F.col("km") <= reach_km)
            .select("lat", "lon", "city_ord", "city", "km"))


def partitioned_by(df: DataFrame, key: list[str]) -> DataFrame:
    """Hash-partition rows by ``key`` into ``spark.sql.shuffle.partitions`` partitions.

    The explicit partition count keeps adaptive execution from merging the
    partitions of a small shuffle into one task, which matters for the
    CPU-heavy pairing with the gazetteer that follows.  A following
    aggregate on ``key`` (such as de-duplication) reuses this partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *key)


def distances(points: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Every point paired with every place, with the geodesic distance in km."""
    return with_geodesic_km(points.join(cities, F.lit(True)), lat, lon, "city_lat", "city_lon", "km")


def place_pairs(cities: DataFrame) -> DataFrame:
    """Every unordered pair of distinct places (ord_a < ord_b) with their distance."""
    a = cities.select(F.col("city_ord").alias("ord_a"), F.col("city").alias("city_a"),
                      F.col("city_lat").alias("lat_a"), F.col("city_lon").alias("lon_a"))
    b = cities.select(F.col("city_ord").alias("ord_b"), F.col("city").alias("city_b"),
                                         F.col("city_lat").alias("lat_b"), F.col("city_lon").alias("lon_b"))
    pairs = a.join(b, F.col("ord_a") < F.col("ord_b"))
    return with_geodesic_km(pairs, "lat_a", "lon_a", "lat_b", "lon_b", "km").select(
        "ord_a", "ord_b", "city_a", "city_b", "km")


def gazetteer_problems(gazetteer: DataFrame) -> DataFrame:
    """Entries that cannot be matched or repeat an earlier entry's name or coordinates.

    Problems: null_coordinate; duplicate_coordinates (both coordinates equal to
    an earlier entry's); duplicate_name (equal after trimming and case-folding).
    ``earlier_ord`` is the smallest matching earlier entry.
    """
    # Case-folding: upper case merges letters that lower case keeps apart, such as sharp s and ss.
    trimmed = F.regexp_replace(F.col("city"), r"(?U)^\s+|\s+$", "")
    g = gazetteer.select("city_ord", "city", "city_lat", "city_lon", F.lower(F.replace(F.upper(trimmed), F.lit("\u1e9e"), F.lit("SS"))).alias("name_key"))
    nulls = g.where(F.col("city_lat").isNull() | F.col("city_lon").isNull()).select(
        "city_ord", F.lit("null_coordinate").alias("problem"), "city", F.lit(None).cast("int").alias("earlier_ord"))

    def repeats(cols: list[str], problem: str) -> DataFrame:
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        base = g.where(present)
        first = base.groupBy(*cols).agg(F.min("city_ord").alias("earlier_ord"))
        return (base.join(first, cols).where(F.col("city_ord") > F.col("earlier_ord"))
                .select("city_ord", F.lit(problem).alias("problem"), "city", "earlier_ord"))

    return nulls.unionByName(repeats(["city_lat", "city_lon"], "duplicate_coordinates")) \
        .unionByName(repeats(["name_key"], "duplicate_name"))


def load_gazetteer(df: DataFrame, name: str = "city", lat: str = "city_lat", lon: str = "city_lon",
                   order: str = "city_ord") -> DataFrame:
    """A caller's table of places as the gazetteer schema, entries without both coordinates dropped."""
    return places(df.select(F.col(order).cast("int").alias("city_ord"), F.col(name).alias("city"),
                            F.col(lat).cast("double").alias("city_lat"), F.col(lon).cast("double").alias("city_lon")))
