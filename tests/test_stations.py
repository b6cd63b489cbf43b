"""Per-station sequence reports against brute-force ordered scans."""

from __future__ import annotations

from collections import defaultdict

import pytest

import bruteforce as bf
from helpers import norm, rows_of, same
from airstream.plans import stations as SP


@pytest.fixture(scope="module")
def series(tables):
    s = defaultdict(list)
    for r in bf.readings(tables):
        if r["lat"] is not None and r["lon"] is not None:
            s[(r["lat"], r["lon"])].append(r)
    for rs in s.values():
        rs.sort(key=lambda r: (r["ts"], r["partition"], r["offset"]))
    return s


def test_level_changes(spark, tables, series):
    exp = []
    for (lat, lon), rs in series.items():
        prev = None
        for r in rs:
            d7 = None if prev is None or r["mq7"] is None or prev["mq7"] is None else r["mq7"] - prev["mq7"]
            d135 = None if prev is None or r["mq135"] is None or prev["mq135"] is None else r["mq135"] - prev["mq135"]
            exp.append((r["partition"], r["offset"], lat, lon, d7, d135))
            prev = r
    same(rows_of(SP.consecutive_level_change(spark, tables)), [tuple(norm(x) for x in e) for e in exp])


def test_silences_and_streaks(spark, tables, series):
    gaps, streaks = [], []
    for (lat, lon), rs in series.items():
        for a, b in zip(rs, rs[1:]):
            h = (b["ts"] - a["ts"]).total_seconds() / 3600
            if h > 6:
                gaps.append((norm(lat), norm(lon), norm(a["ts"]), norm(b["ts"]), norm(h)))
        run = []
        for r in rs + [None]:
            if r is not None and r["dangerous"]:
                run.append(r)
                continue
            if len(run) >= 3:
                streaks.append((norm(lat), norm(lon), run[0]["partition"], run[0]["offset"], norm(run[0]["ts"]),
                                norm(run[-1]["ts"]), len(run)))
            run = []
    same(rows_of(SP.station_silence_gaps(spark, tables)), gaps)
    same(rows_of(SP.dangerous_streaks(spark, tables)), streaks)


def test_anomaly_model_flags_held_out_outliers(spark):
    import datetime as dt
    import random
    from airstream.operators.anomaly import anomalies
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 2)
    rows, planted = [], set()
    # Made-up readings: three stations with steady levels; a few later readings are pushed far off.
    for s, (lat, lon) in enumerate([(10.0, -72.0), (11.0, -73.0), (9.5, -71.5)]):
        for i in range(200):
            mq7, mq135 = 100 + rnd.gauss(0, 2), 200 + rnd.gauss(0, 2)
            if i >= 150 and i % 17 == 0:
                mq7 = 160.0
                planted.add((s, i))
            if i == 190 and s == 2:
                mq135 = float("nan")
                planted.add((s, i))
            rows.append((s, i, base + dt.timedelta(hours=i), lat, lon, mq7, mq135))
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, lat double, lon double, mq7 double, mq135 double")
    flagged = {(r["partition"], r["offset"]) for r in anomalies(df, base + dt.timedelta(hours=150)).collect()}
    assert flagged == planted


def test_station_activity_by_city(spark, tables):
    """Locations per day and city, and those whose reading follows more than six hours of silence."""
    import datetime as dt
    from collections import defaultdict

    rows = [r for r in bf.readings(tables) if r["lat"] is not None and r["lon"] is not None]
    seen, silent, last = defaultdict(set), defaultdict(set), {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["partition"], r["offset"])):
        place = (repr(r["lat"]), repr(r["lon"]))
        group = (r["ts"].date(), r["city"])
        seen[group].add(place)
        if place in last and r["ts"] - last[place] > dt.timedelta(hours=6):
            silent[group].add(place)
        last[place] = r["ts"]
    got = {(r["day"], r["nearest_city"]): (r["locations"], r["silent"], r["silent_share"])
           for r in SP.station_activity_by_city(spark, tables).collect()}
    assert got == {g: (len(p), len(silent[g]), len(silent[g]) / len(p)) for g, p in seen.items()}
