"""Hotspots: groups of locations linked by chains of neighbours.

Two locations are neighbours when their WGS-84 geodesic distance is at most
one kilometre.  Dense areas are handled without forming all pairs:

* Locations fall into fine cells 0.005 degrees tall, with fewer around the
  earth toward the poles.  A cell is at most 0.5585 km tall and 0.557 km wide
  at any latitude (diagonal below 0.79 km),
  so all locations of a cell are neighbours: a cell is one vertex, and no
  pair inside it is formed.
* For short distances the ellipsoidal distance lies within [0.9944, 1.0045]
  times the great-circle distance on the mean sphere (the range of the
  meridional and prime-vertical radii).  A spherical distance of at most
  0.99 km therefore proves neighbours, and one above 1.01 km rules them out.
* Each cell meets the occupied cells within reach in its own row and those
  north of it.  The distance between their smallest locations links most of
  them, or shows that they are too far apart.
* Only pairs of cells that are in different groups by then compare their
  locations, first by the spherical distance; pairs in the uncertain
  0.99-1.01 km band are settled with the exact geodesic.

Groups are found by contraction: linked cells become one vertex, until no link
is left.  Links inside a tile of the earth are followed there, since a tile
holds a bounded number of cells; what crosses tiles is contracted in rounds, in
which every vertex joins a neighbour and the graph shrinks by a constant
factor.  So long chains take few rounds.  Each step is written to the shared
checkpoint folder and read back, which cuts the lineage.
"""

from __future__ import annotations

import logging
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.functions.geodesic import with_geodesic_km
from airstream.operators.geo import MEAN_RADIUS_KM, sphere_km
from airstream.session import written

log = logging.getLogger(__name__)

# Fine cells, in degrees; every pair of locations inside one is a neighbour pair.
CELL_DEG = 0.005
CELL_DIAGONAL_KM = 0.79
# Kilometres per degree of latitude, at least.
MIN_KM_PER_DEG_LAT = 110.574
# A little more than one kilometre as an angle at the earth's centre.
REACH_RAD = 1.02 / MEAN_RADIUS_KM
# Spherical distances that settle the one-kilometre test either way.
SURE_NEAR_KM = 0.99
SURE_FAR_KM = 1.01
# A cell's number is its row, counted from the south pole, and its column in the low bits.
SOUTH_ROW = round(90 / CELL_DEG)
COLUMN_BITS = 17
# Tiles whose links are followed in one task, in degrees.
TILE_DEG = (1, 10)


def _columns(row):
    """Cells around the earth in a row of latitude, so that none is wider than CELL_DEG at the equator."""
    edge = F.greatest(F.least(F.abs(row), F.abs(row + 1)) * F.lit(CELL_DEG), F.lit(0.0))
    return F.greatest(F.ceil(F.lit(360.0 / CELL_DEG) * F.cos(F.radians(F.least(edge, F.lit(90.0))))), F.lit(1))


def _number(row: Column, column: Column) -> Column:
    return (row + SOUTH_ROW) * 2 ** COLUMN_BITS + column


def _with_cells(locations: DataFrame) -> DataFrame:
    """(lat, lon) with the number of its ``cell``, the last column meeting the first at longitude 180."""
    row = F.floor(F.col("lat") / CELL_DEG)
    rows = locations.select("lat", "lon", row.alias("row"), _columns(row).alias("n"))
    column = F.floor((F.col("lon") + 180.0) / 360.0 * F.col("n"))
    return rows.select("lat", "lon", _number(F.col("row"), F.pmod(column, F.col("n"))).alias("cell"))


def _tile(cell: str, degrees: int) -> Column:
    """The tile of so many degrees in which a cell lies."""
    row = F.shiftright(cell, COLUMN_BITS)
    column = F.col(cell).bitwiseAND(2 ** COLUMN_BITS - 1) / _columns(row - SOUTH_ROW)
    return F.floor(row * CELL_DEG / degrees) * 1000 + F.floor(column * (360 / degrees))


def cell_pairs(cells: DataFrame) -> DataFrame:
    """Pairs of cells (a, b) that may hold neighbours, once each, ``sure`` when their smallest locations are."""
    reach = int(math.floor(1.0 / (CELL_DEG * MIN_KM_PER_DEG_LAT))) + 1
    row = F.shiftright("cell", COLUMN_BITS) - SOUTH_ROW
    # Everything within reach of a cell lies within this many degrees of longitude; near a pole, all around it.
    edge = F.least(F.greatest(F.abs("row"), F.abs(F.col("row") + 1)) * CELL_DEG, F.lit(90.0))
    spread = F.lit(math.sin(REACH_RAD)) / F.cos(F.radians(edge))
    turn = F.when(F.abs(spread) < 1, F.asin(spread) / (2 * math.pi)).otherwise(F.lit(0.5))
    placed = (cells.withColumn("row", row)
              .withColumns({"west": F.col("cell").bitwiseAND(2 ** COLUMN_BITS - 1) / _columns(F.col("row")),
                            "east": (F.col("cell").bitwiseAND(2 ** COLUMN_BITS - 1) + 1) / _columns(F.col("row")),
                            "turn": turn, "to": F.explode(F.sequence(F.col("row"), F.col("row") + reach))})
              .withColumn("n", _columns(F.col("to"))))
    first = F.floor((F.col("west") - F.col("turn")) * F.col("n"))
    last = F.least(F.floor((F.col("east") + F.col("turn")) * F.col("n")), first + F.col("n") - 1)
    probes = (placed.select(F.col("cell").alias("a"), "lat", "lon", "locations", "to", "n", F.explode(F.sequence(first, last)).alias("column"))
              .withColumn("b", _number(F.col("to"), F.pmod("column", "n"))).where("b > a"))
    others = cells.select(F.col("cell").alias("b"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                          F.col("locations").alias("locations2"))
    # Other locations of a cell may be nearer by its diagonal.
    nearer = ((F.col("locations") > 1).cast("int") + (F.col("locations2") > 1).cast("int")) * CELL_DIAGONAL_KM * 1.01
    return (probes.join(others, "b").withColumn("km", sphere_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
            .where(F.col("km") <= SURE_FAR_KM + nearer).select("a", "b", (F.col("km") <= SURE_NEAR_KM).alias("sure")))


def neighbour_cells(pairs: DataFrame, located: DataFrame) -> DataFrame:
    """Those of the cell pairs (a, b) that hold two neighbouring locations."""
    here = pairs.join(located.withColumnRenamed("cell", "a"), "a")
    there = located.select(F.col("cell").alias("b"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    km = sphere_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    # A semi-join stops at the first hit and emits no pairs of locations.
    sure = written(here.alias("h").join(there.alias("t"), (F.col("h.b") == F.col("t.b")) & (km <= SURE_NEAR_KM), "left_semi")
                   .select("a", "b").distinct(), "near_cells")
    band = here.join(sure, ["a", "b"], "left_anti").join(there, "b").where((km > SURE_NEAR_KM) & (km <= SURE_FAR_KM))
    settled = with_geodesic_km(band, "lat", "lon", "lat2", "lon2", "km").where(F.col("km") <= 1.0)
    return sure.unionByName(settled.select("a", "b").distinct())


def merged_in_tiles(links: DataFrame, degrees: int) -> DataFrame:
    """(vertex, into) by all links that stay inside a tile."""
    def joined(tile: pd.DataFrame) -> pd.DataFrame:
        parent = {v: v for v in pd.unique(tile[["a", "b"]].to_numpy().ravel()).tolist()}

        def root(v: int) -> int:
            while parent[v] != v:
                parent[v] = v = parent[parent[v]]
            return v
        for a, b in zip(tile["a"].tolist(), tile["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        return pd.DataFrame({"vertex": list(parent), "into": [root(v) for v in parent]})

    inside = links.withColumn("tile", _tile("a", degrees)).where(F.col("tile") == _tile("b", degrees))
    return inside.groupBy("tile").applyInPandas(joined, "vertex long, into long")


def merged_with_neighbour(links: DataFrame, seed: int) -> DataFrame:
    """(vertex, into): of itself and its neighbours, every linked vertex picks the one that a shuffled order puts first."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    own, other = [F.struct(F.xxhash64(F.col(v), F.lit(seed)).alias("place"), F.col(v).alias("into")) for v in "ab"]
    return both.groupBy(F.col("a").alias("vertex")).agg(F.min(F.least(own, other)).alias("first")).select("vertex", "first.into")


def _moved(df: DataFrame, columns: list[str], merged: DataFrame) -> DataFrame:
    """``df`` with every vertex in the columns replaced by the one it went into."""
    for column in columns:
        into = merged.select(F.col("vertex").alias(column), "into")
        df = df.join(into, column, "left").withColumn(column, F.coalesce("into", column)).drop("into")
    return df


def contracted(groups: DataFrame, links: DataFrame, merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells' groups (cell, vertex) and the links between vertices, after each vertex went ``into`` another."""
    merged = written(merged, "merged_cells")
    return (written(_moved(groups, ["vertex"], merged), "cell_groups"),
            written(_moved(links, ["a", "b"], merged).where("a <> b").select("a", "b").distinct(), "cell_links"))


def cell_groups(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Every cell with the vertex that stands for its hotspot: (cell, vertex)."""
    pairs = written(cell_pairs(cells), "cell_pairs")
    sure = pairs.where("sure").select("a", "b")
    groups, links = contracted(cells.select("cell", F.col("cell").alias("vertex")), sure, merged_in_tiles(sure, TILE_DEG[0]))
    by_cell = groups.select(F.col("cell").alias("vertex"), F.col("vertex").alias("into"))
    apart = _moved(pairs.where("not sure").select("a", "b", F.col("a").alias("va"), F.col("b").alias("vb")), ["va", "vb"], by_cell)
    found = neighbour_cells(written(apart.where("va <> vb").select("a", "b"), "open_cell_pairs"), located)
    links = written(links.unionByName(_moved(found, ["a", "b"], by_cell).select("a", "b")).distinct(), "cell_links")
    for degrees in TILE_DEG:
        groups, links = contracted(groups, links, merged_in_tiles(links, degrees))
    rounds = 0
    while links.limit(1).count():
        rounds += 1
        groups, links = contracted(groups, links, merged_with_neighbour(links, rounds))
    log.info("hotspots: %d rounds across tiles", rounds)
    return groups


def hotspots(locations: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Every location with its hotspot's smallest location and the hotspot's size (locations in it)."""
    if max_km != 1.0:
        raise ValueError("the cell sizes are fixed for neighbours up to one kilometre apart")
    located = _with_cells(locations)
    cells = written(located.groupBy("cell").agg(F.min(F.struct("lat", "lon")).alias("least"), F.count(F.lit(1)).alias("locations"))
                    .select("cell", "least.lat", "least.lon", "locations"), "cells")
    grouped = cell_groups(located, cells).join(cells, "cell")
    found = grouped.groupBy("vertex").agg(F.min(F.struct("lat", "lon")).alias("least"), F.sum("locations").alias("hotspot_size"))
    of_cell = written(grouped.select("cell", "vertex").join(found, "vertex").select(
        "cell", F.col("least.lat").alias("hotspot_lat"), F.col("least.lon").alias("hotspot_lon"), "hotspot_size"), "hotspots_of_cells")
    return located.join(of_cell, "cell").select("lat", "lon", "hotspot_lat", "hotspot_lon", "hotspot_size")
