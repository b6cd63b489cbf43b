"""Geodesic distances and gazetteer matching against a plain-Python solver."""

from __future__ import annotations

import math

import pytest

import bruteforce as bf
from helpers import norm, rows_of, same
from airstream.functions.geodesic import with_geodesic_km
from airstream.plans import geo as GP
from airstream.plans import samples as SMP

KNOWN = [  # (from lat, lon, to lat, lon, km); published WGS-84 values
    (0.0, 0.0, 0.0, 0.0, 0.0),
    (0.0, 0.0, 0.0, 1.0, 111.319491),
    (0.0, 0.0, 1.0, 0.0, 110.574389),
    (0.0, 0.0, 90.0, 0.0, 10001.965729),
    (0.0, 0.0, 0.451, 0.0, 49.869009),
    (0.0, 0.0, 0.0, 0.4494, 50.026979),
    (-1.0, -79.0, -3.0, -80.0, 247.555572),
]


def test_known_distances_and_antipodal(spark):
    df = spark.createDataFrame([c[:4] for c in KNOWN] + [(0.0, 0.0, 0.5, 179.7)], "a double, b double, c double, d double")
    got = [r["km"] for r in with_geodesic_km(df, "a", "b", "c", "d").collect()]
    for (*_, km), g in zip(KNOWN, got):
        assert abs(g - km) < 1e-6
    assert got[-1] is None


def test_symmetry_and_python_solver(spark):
    pts = [(8.1 + i * 0.37, -75.3 + i * 0.29, 12.9 - i * 0.41, -70.1 - i * 0.33) for i in range(12)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    fwd = with_geodesic_km(df, "a", "b", "c", "d").collect()
    back = with_geodesic_km(df, "c", "d", "a", "b").collect()
    for p, f, b in zip(pts, fwd, back):
        assert abs(f["km"] - b["km"]) < 1e-9
        assert abs(f["km"] - bf.vincenty_km(*p)) < 1e-6


def test_tie_goes_to_earlier_entry(spark):
    from airstream.operators.geo import with_nearest_city
    cities = spark.createDataFrame([(0, "east", 0.0, 1.0), (1, "west", 0.0, -1.0)],
                                   "city_ord int, city string, city_lat double, city_lon double")
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 3.0), (3, 95.0, 1.0)], "id long, lat double, lon double")
    got = {r["id"]: (r["city_ord"], r["city"]) for r in with_nearest_city(pts, cities).collect()}
    assert got == {1: (0, "east"), 2: (None, None), 3: (None, None)}


def test_gazetteer_validation_and_pairs(spark, small_tables):
    g = sorted(bf.records(small_tables, "gazetteer"), key=lambda e: e["city_ord"])
    exp = []
    for i, e in enumerate(g):
        if e["city_lat"] is None or e["city_lon"] is None:
            exp.append((e["city_ord"], "null_coordinate", e["city"], None))
        else:
            same_xy = [x["city_ord"] for x in g[:i] if x["city_lat"] == e["city_lat"] and x["city_lon"] == e["city_lon"]]
            if same_xy:
                exp.append((e["city_ord"], "duplicate_coordinates", e["city"], min(same_xy)))
        same_name = [x["city_ord"] for x in g[:i] if x["city"].strip().lower() == e["city"].strip().lower()]
        if same_name:
            exp.append((e["city_ord"], "duplicate_name", e["city"], min(same_name)))
    same(rows_of(GP.gazetteer_validation(spark, small_tables)), exp)
    cities = bf.cities(small_tables)
    exp = [(a["city_ord"], b["city_ord"], a["city"], b["city"],
            round(bf.vincenty_km(a["city_lat"], a["city_lon"], b["city_lat"], b["city_lon"]), 5))
           for a in cities for b in cities if a["city_ord"] < b["city_ord"]]
    same(rows_of(GP.city_pair_distances(spark, small_tables), places=5), exp)


@pytest.fixture(scope="module")
def small_recs(small_tables):
    return bf.readings(small_tables)


def _nearest_rows(recs, cities):
    out = {}
    for r in recs:
        lat, lon = r["lat"], r["lon"]
        ok = lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon) and -90 <= lat <= 90
        out[(r["partition"], r["offset"])] = bf.nearest(lat, lon, cities) if ok else None
    return out


def test_nearest_city_and_mismatches(spark, small_tables, small_recs):
    cities = bf.cities(small_tables)
    best = _nearest_rows(small_recs, cities)
    exp = [(k[0], k[1], b[1] if b else None, b[2] if b else None, round(b[0], 5) if b else None) for k, b in best.items()]
    same(rows_of(GP.nearest_city_recompute(spark, small_tables), places=5), exp)
    exp = []
    for r in small_recs:
        if r["lat"] is None or r["lon"] is None:
            continue
        b = best[(r["partition"], r["offset"])]
        city, km = (b[2], b[0]) if b else (None, None)
        bad = r["city"] is None or r["city"] != city or r["km"] is None or km is None or abs(r["km"] - km) > 0.01 * km + 0.01
        if bad:
            exp.append((r["partition"], r["offset"], r["city"], norm(r["km"], 5), city, norm(km, 5)))
    same(rows_of(GP.claimed_city_mismatches(spark, small_tables), places=5), exp)
    groups = {}
    for r in small_recs:
        b = best[(r["partition"], r["offset"])]
        if r["lat"] is None or r["lon"] is None or not b:
            continue
        g = groups.setdefault((b[1], b[2]), [0, 0])
        g[0] += 1
        g[1] += r["dangerous"]
    exp = [(k[0], k[1], v[0], v[1], norm(v[1] / v[0])) for k, v in groups.items()]
    same(rows_of(GP.danger_by_recomputed_city(spark, small_tables)), exp)


def test_city_distances_cover_all_pairs(spark, small_tables):
    rows = bf.readings(small_tables, dedup=False)
    locs = {(r["lat"], r["lon"]) for r in rows if r["lat"] is not None and r["lon"] is not None
            and math.isfinite(r["lat"]) and math.isfinite(r["lon"]) and -90 <= r["lat"] <= 90}
    cities = bf.cities(small_tables)
    got = GP.city_distances(spark, small_tables).collect()
    assert len(got) == len(locs) * len(cities)
    by = {c["city_ord"]: c for c in cities}
    for r in got[:: max(1, len(got) // 500)]:
        c = by[r["city_ord"]]
        assert abs(r["km"] - bf.vincenty_km(r["lat"], r["lon"], c["city_lat"], c["city_lon"])) < 1e-6


def _samples(folder):
    seen = {}
    for r in bf.records(folder, "sensor_samples"):
        seen.setdefault(r["sample_id"], r)
    return seen


def _usable(s):
    lat, lon = s["lat"], s["lon"]
    return lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon) \
        and -90 <= lat <= 90 and -180 <= lon <= 180


def test_samples(spark, tables):
    samples = _samples(tables)

    def reason(s):
        if s["lat"] is None or s["lon"] is None:
            return "null_coordinate"
        if not _usable(s):
            return "bad_coordinate"
        if s["mq7"] is None or s["mq135"] is None:
            return "missing_level"
        if math.isnan(s["mq7"]) or math.isnan(s["mq135"]):
            return "nan_level"
        return None
    exp = [(i, reason(s)) for i, s in samples.items() if reason(s)]
    same(rows_of(SMP.sample_quarantine(spark, tables)), exp)
    d = SMP.deduplicated_samples(spark, tables)
    assert d.count() == len(samples)
    assert d.select("sample_id").distinct().count() == len(samples)


def test_sample_enrichment(spark, small_tables):
    samples = _samples(small_tables)
    cities = bf.cities(small_tables)
    near = {i: (bf.nearest(s["lat"], s["lon"], cities) if _usable(s) else None) for i, s in samples.items()}
    got = {r["sample_id"]: r for r in GP.enrich_and_publish_samples(spark, small_tables).collect()}
    assert set(got) == set(samples)
    import json
    for i, s in samples.items():
        b = near[i]
        assert got[i]["nearest_city"] == (b[2] if b else None)
        assert (got[i]["distance_to_city_km"] is None) == (b is None)
        if b:
            assert abs(got[i]["distance_to_city_km"] - b[0]) < 1e-6
        v = json.loads(got[i]["value"])
        lvl = v["MQ-7"].get("pollution_level")
        assert (lvl is None and s["mq7"] is None) or (isinstance(lvl, float) and (math.isnan(lvl) and math.isnan(s["mq7"]) or lvl == s["mq7"]))
        if s["lat"] is None or s["lon"] is None:
            assert v.get("location") is None
        else:
            assert v["location"][0] == s["lat"] or (math.isnan(v["location"][0]) and math.isnan(s["lat"]))
    won = {b[1] for b in near.values() if b}
    exp = [(e["city_ord"], e["city"], e["city_lat"] is not None and e["city_lon"] is not None)
           for e in bf.records(small_tables, "gazetteer") if e["city_ord"] not in won]
    same(rows_of(GP.cities_never_nearest(spark, small_tables)), exp)
    exp = []
    for i, s in samples.items():
        b = near[i]
        if not b:
            continue
        b7, b135 = (10.0, 20.0) if b[0] > 50.0 else (100.0, 200.0)

        def strays(x, base):
            return x is not None and (math.isnan(x) or abs(x - base) > 5.0)
        if strays(s["mq7"], b7) or strays(s["mq135"], b135):
            exp.append((i, b[0], s["mq7"], s["mq135"],
                        None if s["mq7"] is None else s["mq7"] - b7, None if s["mq135"] is None else s["mq135"] - b135))
    same(rows_of(GP.sample_baseline_deviations(spark, small_tables), places=5),
         [(e[0], norm(e[1], 5), *[norm(x, 5) for x in e[2:]]) for e in exp])
    got_ids = {r["sample_id"] for r in GP.sample_baseline_deviations(spark, small_tables).collect()}
    assert got_ids == {e[0] for e in exp}


def test_hotspots_match_all_pairs_union_find(spark, small_tables):
    rows = bf.readings(small_tables, dedup=False)
    locs = sorted({(r["lat"], r["lon"]) for r in rows if r["dangerous"] and r["lat"] is not None and r["lon"] is not None
                   and math.isfinite(r["lat"]) and math.isfinite(r["lon"]) and -90 <= r["lat"] <= 90 and -180 <= r["lon"] <= 180})
    parent = {p: p for p in locs}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p
    for i, a in enumerate(locs):
        for b in locs[i + 1:]:
            if abs(a[0] - b[0]) < 0.02 and abs(a[1] - b[1]) < 0.05 and bf.vincenty_km(*a, *b) <= 1.0:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = bf.group(locs, find)
    exp = [(norm(p[0]), norm(p[1]), norm(min(c)[0]), norm(min(c)[1]), len(c)) for c in comps.values() for p in c]
    same(rows_of(GP.danger_hotspot_clusters(spark, small_tables)), exp)


def test_hotspot_chains_link_through_neighbours(spark):
    from airstream.operators.hotspots import hotspots
    # Made-up points: a chain of five 0.8 km steps (ends 3.2 km apart), plus one lone point.
    step = 0.8 / 110.574
    pts = [(10.0 + i * step, -72.0) for i in range(5)] + [(10.5, -72.5)]
    got = {(r["lat"], r["lon"]): (r["hotspot_lat"], r["hotspot_size"])
           for r in hotspots(spark.createDataFrame(pts, "lat double, lon double")).collect()}
    assert all(got[p] == (10.0, 5) for p in pts[:5])
    assert got[pts[5]] == (10.5, 1)


def test_hotspots_dense_cluster_and_boundary_band(spark):
    import random
    from airstream.operators.hotspots import hotspots
    rnd = random.Random(3)
    # Made-up points: a dense blob of 300 points within about 0.4 km, plus pairs spaced near 1 km
    # (just inside and just outside) so that the uncertain band is exercised.
    blob = [(10.0 + rnd.uniform(-0.0018, 0.0018), -72.0 + rnd.uniform(-0.0018, 0.0018)) for _ in range(300)]
    step_in = 0.9995 / 110.5742      # slightly under 1 km of latitude near 10 degrees
    step_out = 1.0005 / 110.5742     # slightly over
    pairs = [(11.0, -73.0), (11.0 + step_in, -73.0), (12.0, -74.0), (12.0 + step_out, -74.0)]
    pts = sorted(set(blob + pairs))
    got = {(r["lat"], r["lon"]): (r["hotspot_lat"], r["hotspot_lon"], r["hotspot_size"])
           for r in hotspots(spark.createDataFrame(pts, "lat double, lon double")).collect()}
    parent = {p: p for p in pts}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if bf.vincenty_km(*a, *b) <= 1.0:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = bf.group(pts, find)
    for c in comps.values():
        lo = min(c)
        for p in c:
            assert got[p] == (lo[0], lo[1], len(c))
    assert got[pairs[0]][2] == 2 and got[pairs[2]][2] == 1


def test_hotspots_follow_long_winding_chains_in_few_steps(spark):
    from airstream.operators.hotspots import hotspots
    # Made-up points: one chain of 0.8 km steps that winds up and down through 60 columns, near a tile's corner.
    step, pts = 0.8 / 110.574, []
    for column in range(60):
        up = [(9.97 + i * step, -72.1 + 3 * column * step) for i in range(8)]
        pts += up if column % 2 == 0 else up[::-1]
        pts += [(pts[-1][0], pts[-1][1] + i * step) for i in (1, 2)]
    spark.sparkContext.setJobGroup("winding chain", "hotspots of a winding chain")
    try:
        got = hotspots(spark.createDataFrame(pts, "lat double, lon double")).collect()
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("winding chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(got) == len(pts) and {(r["hotspot_lat"], r["hotspot_lon"], r["hotspot_size"]) for r in got} == {(*min(pts), len(pts))}
    assert jobs < 150


def test_tie_break_ignores_row_order_and_partitioning(spark):
    from airstream.operators.geo import with_nearest_city
    # Made-up places: two pairs at identical coordinates and a symmetric pair around the origin.
    rows = [(5, "e2", 0.0, 1.0), (2, "e1", 0.0, 1.0), (9, "w", 0.0, -1.0), (7, "far", 3.0, 3.0)]
    pts = spark.createDataFrame([(i, 0.0, 0.1 * (i % 3 - 1)) for i in range(30)], "id long, lat double, lon double")
    results = []
    for order, parts in ((rows, 1), (rows[::-1], 4), (sorted(rows, key=lambda r: r[1]), 7)):
        cities = spark.createDataFrame(order, "city_ord int, city string, city_lat double, city_lon double").repartition(parts)
        got = sorted((r["id"], r["city_ord"]) for r in with_nearest_city(pts.repartition(parts, "id"), cities).collect())
        results.append(got)
    assert results[0] == results[1] == results[2]
    by_id = dict(results[0])
    assert by_id[1] == 2  # at lon 0.0 east and west are equidistant: the smaller city_ord wins
    assert by_id[2] == 2 and by_id[0] == 9  # east goes to the earlier of the duplicates


def test_slowly_settling_pairs_have_a_distance(spark):
    pairs = [(1.0, 0.0, 1.0, 178.0, 19705.254), (20.0, 0.0, -19.0, 179.0, 19862.774), (0.0, 0.0, 0.0, 179.9, None)]
    table = spark.createDataFrame(pairs, "a double, b double, c double, d double, expected double")
    for r in with_geodesic_km(table, "a", "b", "c", "d").collect():
        assert (r["km"] is None) if r["expected"] is None else abs(r["km"] - r["expected"]) < 0.001


def test_hotspots_at_poles_and_date_line(spark):
    from airstream.operators.hotspots import hotspots
    # Made-up points: pairs across longitude 180, near and across both poles, and one far from all.
    groups = [[(0.0, 180.0), (0.0, 179.999), (0.0, -179.996)], [(89.99, 0.0), (89.99, 30.0)], [(-89.998, 10.0), (-89.998, -170.0), (-90.0, 0.0)],
              [(60.0, 0.0)]]
    got = {(r["lat"], r["lon"]): (r["hotspot_lat"], r["hotspot_lon"], r["hotspot_size"])
           for r in hotspots(spark.createDataFrame([p for g in groups for p in g], "lat double, lon double")).collect()}
    assert got == {p: (*min(g), len(g)) for g in groups for p in g}


def test_nearest_place_equals_brute_force_anywhere(spark):
    import random
    from airstream.operators.geo import with_nearest_city
    rng = random.Random(8)
    # Made-up places and points all over the earth, some at poles, cell edges and the date line.
    spot = lambda: (rng.choice([90.0, -90.0, 0.0, rng.uniform(-90, 90)]), rng.choice([180.0, -180.0, 10.0, rng.uniform(-180, 180)]))
    cities = [dict(city_ord=i, city=f"c{i}", city_lat=a, city_lon=b) for i, (a, b) in enumerate([spot() for _ in range(60)])]
    points = [(i, *spot()) for i in range(150)] + [(200, None, 1.0), (201, float("nan"), 1.0), (202, 91.0, 0.0)]
    table = spark.createDataFrame([tuple(c.values()) for c in cities], "city_ord int, city string, city_lat double, city_lon double")
    rows = with_nearest_city(spark.createDataFrame(points, "id int, lat double, lon double"), table).collect()
    assert len(rows) == len(points)
    for r in rows:
        if r["id"] >= 200:
            assert r["city_ord"] is None
            continue
        km = [bf.vincenty_km(r["lat"], r["lon"], c["city_lat"], c["city_lon"]) for c in cities]
        assert abs(r["km"] - min(k for k in km if k is not None)) < 1e-6


def test_claimed_distance_errors(spark, small_tables, small_recs):
    best = _nearest_rows(small_recs, bf.cities(small_tables))
    errors = bf.group([(best[(r["partition"], r["offset"])], r) for r in small_recs
                       if best[(r["partition"], r["offset"])] and r["km"] is not None and math.isfinite(r["km"])], lambda x: x[0][1])
    got = {r["city_ord"]: r for r in GP.claimed_distance_errors(spark, small_tables).collect()}
    assert {k: v["readings"] for k, v in got.items()} == {k: len(v) for k, v in errors.items()}
    for k, v in errors.items():
        e = sorted(r["km"] - b[0] for b, r in v)
        for p in (5, 50, 95):
            assert abs(got[k][f"p{p:02d}_error"] - e[-(-len(e) * p // 100) - 1]) < 1e-6
