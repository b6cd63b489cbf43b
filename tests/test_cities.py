"""Alerts, exposure, forecasts and the store's repair against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from helpers import norm, rows_of, same
from airstream.operators import alerts as alert_operators
from airstream.operators import exposure
from airstream.operators.alerts import alert_messages, throttled_alerts
from airstream.operators.exposure import city_levels, daily_forecasts, hourly_levels, neighbour_outliers, peak_running_means
from airstream.operators.sequences import with_previous
from airstream.operators.store import backfill
from airstream.plans import cities as CP
from airstream.plans import stations as SP
from airstream.plans import store as DP
from airstream.session import written

START = dt.datetime(2026, 3, 2)
READING = "nearest_city string, ts timestamp, partition int, offset long, lat double, lon double, mq7 double, mq135 double, dangerous boolean"


def alerts_of(readings):
    """(city, ts, partition, offset, readings) by walking each city's dangerous readings."""
    out = []
    for city, rs in bf.group([r for r in readings if r["dangerous"] and r["city"] is not None], lambda r: r["city"]).items():
        for r in sorted(rs, key=lambda r: (r["ts"], r["partition"], r["offset"])):
            if not out or out[-1][0] != city or r["ts"] - out[-1][1] >= dt.timedelta(hours=1):
                out.append([city, r["ts"], r["partition"], r["offset"], 0])
            out[-1][4] += 1
    return [tuple(norm(x) for x in a) for a in out]


def finite(x):
    return x is not None and math.isfinite(x)


def mean(xs):
    return sum(xs) / len(xs) if xs else None


def peaks_of(readings):
    hourly = defaultdict(list)
    for r in readings:
        for s in ("mq7", "mq135"):
            if r["city"] is not None and bf.usable(r[s]):
                hourly[s, r["city"], r["ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(r[s])
    hourly = {k: mean(v) for k, v in hourly.items()}
    peaks = defaultdict(lambda: [-math.inf] * 2)
    for (s, city, hour) in hourly:
        window = [hourly[k] for k in ((s, city, hour - dt.timedelta(hours=h)) for h in range(8)) if k in hourly]
        of = peaks[hour.date(), city]
        of[s == "mq135"] = max(of[s == "mq135"], mean(window))
    return [(*k, *[None if x == -math.inf else norm(x) for x in v]) for k, v in peaks.items()]


def outliers_of(readings):
    levels = defaultdict(lambda: {"mq7": [], "mq135": []})
    for r in readings:
        if finite(r["lat"]) and finite(r["lon"]):
            of = levels[r["ts"].date(), r["lat"], r["lon"]]
            for s in of:
                of[s] += [r[s]] if finite(r[s]) else []
    means = {k: {s: mean(x) for s, x in v.items()} for k, v in levels.items()}
    cells = bf.group(means, lambda k: (k[0], math.floor(k[1] * 10), math.floor(k[2] * 10)))
    out = []
    for places in cells.values():
        for k in places:
            row, far = list(k), False
            for s in ("mq7", "mq135"):
                near = mean([means[o][s] for o in places if o != k and means[o][s] is not None])
                row += [means[k][s], near]
                far |= None not in row[-2:] and abs(row[-1] - row[-2]) > 10
            if far:
                out.append(tuple(norm(x) for x in row))
    return out


@pytest.fixture(scope="module")
def readings(tables):
    return bf.readings(tables)


def test_alerts(spark, tables, readings):
    same(rows_of(CP.throttled_danger_alerts(spark, tables)), alerts_of(readings))


def test_peaks_and_neighbours(spark, tables, readings):
    same(rows_of(CP.daily_peak_8h_means(spark, tables)), peaks_of(readings))
    same(rows_of(SP.station_neighbour_check(spark, tables)), outliers_of(readings))


def made_up(seed, n, cities, seconds):
    """Readings of a few cities, most of them of the first, at made-up times that often coincide."""
    rng = random.Random(seed)
    return [{"city": rng.choices(cities, [9] + [1] * (len(cities) - 1))[0], "ts": START + dt.timedelta(seconds=60 * rng.randrange(seconds // 60)),
             "partition": i % 3, "offset": i, "lat": rng.choice([0.01, 0.02, 0.03, 5.0]), "lon": 1.0,
             "mq7": rng.choice([None, math.nan, math.inf, rng.uniform(0, 60)]), "mq135": rng.uniform(0, 60), "dangerous": rng.random() < 0.8}
            for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], READING)


@pytest.mark.parametrize("hours", [30, 400])
def test_a_busy_city_raises_one_alert_an_hour(spark, hours):
    rows = made_up(hours, 3000, ["A", "B", None], hours * 3600)
    alerts = throttled_alerts(frame(spark, rows))
    same(rows_of(alerts), alerts_of(rows))
    assert all('near A"' in r.value or 'near B"' in r.value for r in alert_messages(alerts).collect())


def test_running_means_pass_midnight_and_gaps(spark):
    levels = {0: 10.0, 20: 40.0, 23: 20.0, 26: 90.0, 31: 0.0}
    rows = [{"city": "A", "ts": START + dt.timedelta(hours=h, minutes=5), "partition": 0, "offset": h, "lat": 0.0, "lon": 0.0,
             "mq7": v, "mq135": None, "dangerous": False} for h, v in levels.items()]
    got = {r.day.day: (r.peak_mq7, r.peak_mq135) for r in peak_running_means(frame(spark, rows)).collect()}
    # 02:00 of the next day still sees 20:00 and 23:00, 07:00 only 02:00.
    assert got == {2: (40.0, None), 3: (50.0, None)}


def test_a_location_alone_in_its_cell_has_no_neighbours(spark):
    rows = made_up(7, 300, ["A"], 7200)
    found = rows_of(neighbour_outliers(frame(spark, rows), 1.0))
    assert found and not [r for r in found if r[1] == 5.0]


def test_forecasts_see_earlier_days_only_and_are_good(spark, tables, readings):
    found = rows_of(CP.city_level_forecast(spark, tables), places=9)
    first = dt.date(2026, 3, 23)
    daily, before = defaultdict(list), defaultdict(list)
    for r in readings:
        for s, name in (("mq7", "MQ-7"), ("mq135", "MQ-135")):
            if r["city"] is not None and finite(r[s]):
                daily[r["city"], name, r["ts"].date()].append(r[s])
                if r["ts"].date() < first:
                    before[r["city"], name].append(r[s])
    expected = {k: mean(v) for k, v in daily.items() if k[2] >= first and k[:2] in before}
    assert {r[:3]: r[3] for r in found} == {k: norm(v, 9) for k, v in expected.items()}
    for sensor in ("MQ-7", "MQ-135"):
        rows = [r for r in found if r[1] == sensor]
        assert sum(abs(r[4] - r[3]) for r in rows) <= 1.1 * sum(abs(mean(before[r[:2]]) - r[3]) for r in rows)


def test_later_readings_change_no_forecast(spark):
    rows = made_up(3, 4000, ["A", "B"], 40 * 86400)
    whole = {r[:3]: r[4] for r in rows_of(daily_forecasts(frame(spark, rows), "2026-03-10"))}
    cut = START + dt.timedelta(days=25)
    changed = [r if r["ts"] < cut else {**r, "mq7": 1e6, "mq135": -1e6} for r in rows]
    again = {r[:3]: r[4] for r in rows_of(daily_forecasts(frame(spark, changed), "2026-03-10"))}
    early = [k for k in whole if k[2] <= cut.date()]
    assert len(early) > 60 and all(whole[k] == again[k] for k in early) and whole != again


def paired(records, documents):
    """The repaired store and the ids of surplus documents, by walking each text in order."""
    left = bf.group(sorted(documents, key=lambda d: (d[2], d[0])), lambda d: d[1])
    rows = []
    for partition, offset, ts, text in sorted(records, key=lambda r: (r[2], r[0], r[1])):
        doc = left[text].pop(0) if left.get(text) else None
        rows.append((partition, offset, text, doc and doc[0], norm(doc[2] if doc else ts.timestamp()), doc is None))
    return rows, sorted(d[0] for ds in left.values() for d in ds)


def test_store_backfill(spark, tables):
    records = {}
    for r in bf.records(tables, "air_quality_log"):
        try:
            if r["topic"] == "air_quality" and r["value"] is not None:
                records[r["partition"], r["offset"]] = (r["partition"], r["offset"], r["timestamp"], r["value"].decode())
        except UnicodeDecodeError:
            pass
    documents = [(d["doc_id"], d["mensaje"], d["timestamp"]) for d in bf.records(tables, "stored_readings")]
    same(rows_of(DP.store_backfill(spark, tables)), paired(records.values(), documents)[0])


def test_backfill_ranks_a_common_text_over_many_hours(spark):
    rng = random.Random(2)
    utc = dt.timezone.utc
    records = [(0, i, (START + dt.timedelta(minutes=rng.randrange(9000))).replace(tzinfo=utc), rng.choice(["", "", "a", "b"])) for i in range(2000)]
    documents = [(f"{i:04}", rng.choice(["", "", "a", "c", None]), START.replace(tzinfo=utc).timestamp() + rng.randrange(9000) * 60) for i in range(1500)]
    repaired, surplus = backfill(spark.createDataFrame(records, "partition int, offset long, ts timestamp, text string"),
                                 spark.createDataFrame(documents, "doc_id string, mensaje string, timestamp double"))
    rows, over = paired(records, documents)
    same(rows_of(repaired), rows)
    assert sorted(r.doc_id for r in surplus.collect()) == over and Counter(surplus.columns) == Counter(["doc_id", "mensaje", "timestamp"])


def test_backfill_takes_copies_of_a_record_once(spark):
    at = START.replace(tzinfo=dt.timezone.utc)
    # Made-up messages: the first record was written three times, the store holds two documents of its text.
    records = [(0, 1, at, "a")] * 3 + [(0, 2, at, "b")]
    documents = [("d1", "a", at.timestamp()), ("d2", "a", at.timestamp() + 1)]
    repaired, surplus = backfill(spark.createDataFrame(records, "partition int, offset long, ts timestamp, text string"),
                                 spark.createDataFrame(documents, "doc_id string, mensaje string, timestamp double"))
    assert sorted((r.offset, r.mensaje, r.doc_id, r.added) for r in repaired.collect()) == [(1, "a", "d1", False), (2, "b", None, True)]
    assert [r.doc_id for r in surplus.collect()] == ["d2"]


def series_of(readings):
    levels, out = defaultdict(lambda: defaultdict(list)), defaultdict(dict)
    for r in readings:
        for s in ("mq7", "mq135"):
            if finite(r["lat"]) and finite(r["lon"]) and finite(r[s]):
                levels[r["lat"], r["lon"], s][r["ts"].replace(tzinfo=None)].append(r[s])
    for (lat, lon, s), of in levels.items():
        last = None
        for ts in sorted(of):
            v, hour = mean(of[ts]), ts.replace(minute=0, second=0, microsecond=0)
            while last and ts - last[0] <= dt.timedelta(hours=6) and hour > last[0]:
                out[lat, lon, hour][s] = last[1] + (v - last[1]) * ((hour - last[0]) / (ts - last[0]))
                hour -= dt.timedelta(hours=1)
            if ts.minute == ts.second == ts.microsecond == 0:
                out[lat, lon, ts][s] = v
            last = (ts, v)
    return [tuple(norm(x) for x in (*k, v.get("mq7"), v.get("mq135"))) for k, v in out.items()]


def test_hourly_series(spark, tables, readings):
    same(rows_of(CP.hourly_station_levels(spark, tables)), series_of(readings))
    rows = [{**r, "ts": r["ts"] + dt.timedelta(seconds=r["offset"] % 2)} for r in made_up(9, 600, ["A"], 90 * 3600)]
    same(rows_of(hourly_levels(frame(spark, rows))), series_of(rows))


def test_hourly_series_moves_only_the_levels_next_to_full_hours(spark, monkeypatch):
    steps = []

    def counted(df, *args):
        steps.append(df.count())
        return with_previous(df, *args)

    monkeypatch.setattr(exposure, "with_previous", counted)
    # Made up: one busy location, written with either zero, and missing positions; levels at the same time and on full hours.
    rows = [{**r, "lat": (0.0, -0.0, None)[i % 3], "lon": (-0.0, 0.0)[i % 2], "mq135": r["mq135"] if i % 5 else None}
            for i, r in enumerate(made_up(4, 6000, ["A"], 40 * 3600))]
    same(rows_of(hourly_levels(frame(spark, rows))), series_of(rows))
    assert steps[0] <= 2 * 2 * 40
    assert hourly_levels(frame(spark, rows[2:3])).count() == 0


def levels_at(readings, cities):
    levels = defaultdict(lambda: {"mq7": [], "mq135": []})
    for r in readings:
        if finite(r["lat"]) and finite(r["lon"]) and abs(r["lat"]) <= 90 and abs(r["lon"]) <= 180:
            for s in ("mq7", "mq135"):
                levels[r["ts"].date(), r["lat"], r["lon"]][s] += [r[s]] if finite(r[s]) else []
    near = {p: [(c, km) for c in cities if (km := bf.vincenty_km(*p, c["city_lat"], c["city_lon"])) is not None and km <= 50]
            for p in {k[1:] for k in levels}}
    found = defaultdict(list)
    for (day, *p), of in levels.items():
        if of["mq7"] or of["mq135"]:
            for c, km in near[tuple(p)]:
                found[day, c["city_ord"], c["city"]].append((1 / max(km, 1) ** 2, mean(of["mq7"]), mean(of["mq135"])))

    def weighed(rows, i):
        rows = [r for r in rows if r[i] is not None]
        return sum(r[0] * r[i] for r in rows) / sum(r[0] for r in rows) if rows else None
    return [tuple(norm(x) for x in (*k, len(v), weighed(v, 1), weighed(v, 2))) for k, v in found.items()]


def test_levels_at_places(spark, tables, readings):
    cities = [c for c in bf.records(tables, "gazetteer") if c["city_lat"] is not None and c["city_lon"] is not None]
    same(rows_of(CP.interpolated_city_levels(spark, tables)), levels_at(readings, cities))
    # Made up: positions and places around a pole and the date line.
    rng = random.Random(8)
    spots = [(rng.choice([89.8, -89.9, 0.2, 60.0]) + rng.uniform(-0.1, 0.1), rng.choice([-180.0, 180.0, 179.9, -179.8, 0.0, 90.0])) for _ in range(40)]
    cities = [{"city_ord": i, "city": "x", "city_lat": lat, "city_lon": lon} for i, (lat, lon) in enumerate(spots[:15])]
    rows = [{**r, "lat": lat, "lon": lon} for r, (lat, lon) in zip(made_up(1, 40, ["A"], 7200), spots)]
    places = spark.createDataFrame([tuple(c.values()) for c in cities], "city_ord int, city string, city_lat double, city_lon double")
    same(rows_of(city_levels(frame(spark, rows), places)), levels_at(rows, cities))
