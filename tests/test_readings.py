"""Reading reports against brute-force versions over the small and odd tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

import bruteforce as bf
from helpers import norm, rows_of, same
from airstream.plans import readings as P


def _hour(ts):
    t = ts.tz_convert("UTC").to_pydatetime().replace(tzinfo=None)
    return t.replace(minute=0, second=0, microsecond=0)


def _day(ts):
    return ts.tz_convert("UTC").date()


@pytest.fixture(scope="module")
def recs(tables):
    return bf.readings(tables)


def test_city_level_stats(spark, tables, recs):
    exp = []
    for city, rs in bf.group(recs, lambda r: r["city"]).items():
        row = [city]
        for s in ("mq7", "mq135"):
            v = [r[s] for r in rs if bf.usable(r[s])]
            row += [len(v), statistics.fmean(v) if v else None, min(v) if v else None, max(v) if v else None,
                    statistics.stdev(v) if len(v) > 1 else None]
        exp.append(tuple(norm(x, 4) for x in row))
    same(rows_of(P.city_level_stats(spark, tables), places=4), exp)


def test_level_quantiles_are_ranked_levels(spark, tables, recs):
    groups = bf.group(recs, lambda r: r["city"])
    for row in P.level_quantiles_by_city(spark, tables).collect():
        for s in ("mq7", "mq135"):
            v = sorted(r[s] for r in groups[row["nearest_city"]] if bf.usable(r[s]))
            for q in (50, 95):
                got = row[f"p{q}_{s}"]
                if not v:
                    assert got is None
                    continue
                target = math.ceil(q / 100 * len(v))
                ranks = [i + 1 for i, x in enumerate(v) if x == got]
                assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * len(v) + 1


def test_distinct_locations_estimates(spark, tables):
    rows = bf.readings(tables, dedup=False)
    exact = {c: len({tuple(r["location"]) for r in rs if r["location"] is not None})
             for c, rs in bf.group(rows, lambda r: r["city"]).items()}
    got = {r["nearest_city"]: r["locations"] for r in P.approx_distinct_locations_per_city(spark, tables).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n + 1e-9


def test_top_locations(spark, tables, recs):
    loc = bf.group([r for r in recs if r["lat"] is not None and r["lon"] is not None],
                    lambda r: (r["lat"], r["lon"]))
    order = sorted(loc.items(), key=lambda kv: (-len(kv[1]), kv[0][0], kv[0][1]))[:20]
    exp = [(i + 1, k[0], k[1], len(v)) for i, (k, v) in enumerate(order)]
    same(rows_of(P.top_locations_by_readings(spark, tables), ["rank", "lat", "lon", "readings"]),
         [tuple(norm(x) for x in e) for e in exp])
    order = sorted(loc.items(), key=lambda kv: (-sum(r["dangerous"] for r in kv[1]), kv[0][0], kv[0][1]))[:10]
    exp = [(i + 1, k[0], k[1], sum(r["dangerous"] for r in v), len(v)) for i, (k, v) in enumerate(order)]
    same(rows_of(P.top_dangerous_locations(spark, tables), ["rank", "lat", "lon", "dangerous", "readings"]),
         [tuple(norm(x) for x in e) for e in exp])


def test_heavy_hitters(spark, tables, recs):
    located = [r for r in recs if r["lat"] is not None and r["lon"] is not None]
    loc = bf.group(located, lambda r: (r["lat"], r["lon"]))
    exp = [(k[0], k[1], len(v)) for k, v in loc.items() if len(v) >= 0.01 * len(located)]
    same(rows_of(P.approx_top_locations(spark, tables)), [tuple(norm(x) for x in e) for e in exp])


def _mean(vals):
    v = [x for x in vals if bf.usable(x)]
    return statistics.fmean(v) if v else None


def test_distance_band_summary(spark, tables, recs):
    def band(km):
        if km is None:
            return "unknown"
        return "far" if math.isnan(km) or km > 50.0 else "near"
    exp = [(b, len(rs), sum(r["dangerous"] for r in rs), _mean(r["mq7"] for r in rs), _mean(r["mq135"] for r in rs))
           for b, rs in bf.group(recs, lambda r: band(r["km"])).items()]
    same(rows_of(P.distance_band_summary(spark, tables), places=4), [tuple(norm(x, 4) for x in e) for e in exp])


def _base(km, near, far):
    if km is None:
        return None
    return far if math.isnan(km) or km > 50.0 else near


def test_baseline_levels_and_deviations(spark, tables, recs):
    exp = [(r["partition"], r["offset"], r["km"], _base(r["km"], 100.0, 10.0), _base(r["km"], 200.0, 20.0)) for r in recs]
    same(rows_of(P.baseline_levels(spark, tables)), [tuple(norm(x) for x in e) for e in exp])

    def strays(x, b):
        return x is not None and (math.isnan(x) or abs(x - b) > 5.0)
    exp = []
    for r in recs:
        if r["km"] is None:
            continue
        b7, b135 = _base(r["km"], 100.0, 10.0), _base(r["km"], 200.0, 20.0)
        if strays(r["mq7"], b7) or strays(r["mq135"], b135):
            exp.append((r["partition"], r["offset"], r["km"], r["mq7"], r["mq135"],
                        None if r["mq7"] is None else r["mq7"] - b7, None if r["mq135"] is None else r["mq135"] - b135))
    same(rows_of(P.baseline_deviation_readings(spark, tables)), [tuple(norm(x) for x in e) for e in exp])


def test_sensor_agreement_and_histogram(spark, tables, recs):
    def state(x):
        if x is None:
            return "missing"
        return "above" if math.isnan(x) or x > 5.0 else "not_above"
    exp = [(k[0], k[1], len(v)) for k, v in bf.group(recs, lambda r: (state(r["mq7"]), state(r["mq135"]))).items()]
    same(rows_of(P.sensor_agreement_matrix(spark, tables)), exp)
    hist = {}
    for r in recs:
        for s, name in (("mq7", "MQ-7"), ("mq135", "MQ-135")):
            if bf.usable(r[s]):
                k = (name, math.floor(r[s] / 5) * 5.0)
                hist[k] = hist.get(k, 0) + 1
    same(rows_of(P.level_histogram(spark, tables)), [(k[0], k[1], v) for k, v in hist.items()])


def _malformed(value):
    if value is None or len(value) == 0:
        return True
    try:
        obj = __import__("json").loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return True
    return not isinstance(obj, dict)


def test_hourly_message_counts(spark, tables, recs):
    g = bf.group(recs, lambda r: _hour(r["ts"]))
    exp = [(h, len(rs), sum(r["dangerous"] for r in rs), sum(_malformed(r["value"]) for r in rs)) for h, rs in g.items()]
    same(rows_of(P.hourly_message_counts(spark, tables)), [tuple(norm(x) for x in e) for e in exp])


def test_city_rankings(spark, tables, recs):
    g = bf.group([r for r in recs if r["city"] is not None], lambda r: r["city"])
    counts = {c: sum(r["dangerous"] for r in rs) for c, rs in g.items()}
    levels = sorted(set(counts.values()), reverse=True)
    exp = [(c, n, levels.index(n) + 1) for c, n in counts.items()]
    same(rows_of(P.city_danger_ranking(spark, tables)), exp)
    exp = []
    for c, rs in g.items():
        hot = [r for r in rs if r["dangerous"]]
        if hot:
            f = min(hot, key=lambda r: (r["ts"], r["partition"], r["offset"]))
            exp.append((c, norm(f["ts"]), f["partition"], f["offset"], norm(f["mq7"]), norm(f["mq135"])))
    same(rows_of(P.first_dangerous_per_city(spark, tables)), exp)


def test_share_and_daily_summary(spark, tables, recs):
    g = bf.group(recs, lambda r: r["city"])
    exp = [(c, len(rs), sum(r["dangerous"] for r in rs), sum(r["dangerous"] for r in rs) / len(rs)) for c, rs in g.items()]
    same(rows_of(P.dangerous_share_by_city(spark, tables)), [tuple(norm(x) for x in e) for e in exp])
    d = bf.group(recs, lambda r: (_day(r["ts"]), r["city"]))
    share = {k: sum(r["dangerous"] for r in rs) / len(rs) for k, rs in d.items()}
    exp = [(k[0], k[1], len(rs), sum(r["dangerous"] for r in rs), share[k],
            share.get((k[0] - dt.timedelta(days=1), k[1]))) for k, rs in d.items()]
    same(rows_of(P.daily_city_summary(spark, tables)), [tuple(norm(x) for x in e) for e in exp])


def test_grid_cells(spark, tables, recs):
    rows = [r for r in recs if r["lat"] is not None and r["lon"] is not None
            and not math.isnan(r["lat"]) and not math.isnan(r["lon"])]
    g = bf.group(rows, lambda r: (math.floor(r["lat"] * 10), math.floor(r["lon"] * 10)))
    exp = [(k[0], k[1], len(rs), sum(r["dangerous"] for r in rs), _mean(r["mq7"] for r in rs),
            _mean(r["mq135"] for r in rs)) for k, rs in g.items()]
    same(rows_of(P.grid_cell_levels(spark, tables), places=4), [tuple(norm(x, 4) for x in e) for e in exp])


def test_dangerous_locations(spark, tables, recs):
    g = bf.group([r for r in recs if r["dangerous"]],
                  lambda r: None if r["location"] is None else tuple(r["location"]))
    exp = [(norm(list(k)) if k is not None else None, len(rs), norm(min(r["ts"] for r in rs)),
            norm(max(r["ts"] for r in rs))) for k, rs in g.items()]
    same(rows_of(P.distinct_dangerous_locations(spark, tables)), exp)


def test_typed_table_and_quarantine(spark, tables, recs):
    exp = [(r["partition"], r["offset"], norm(r["ts"]), norm(r["lat"]), norm(r["lon"]), norm(r["mq7"]), norm(r["mq135"]),
            r["city"], norm(r["km"]),
            r["lat"] is not None and r["lon"] is not None and r["mq7"] is not None and r["mq135"] is not None)
           for r in recs]
    same(rows_of(P.readings_typed_table(spark, tables)), exp)

    def reason(r):
        v = r["value"]
        if v is None:
            return "null_value"
        if len(v) == 0:
            return "empty"
        try:
            bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            return "bad_utf8"
        if _malformed(v):
            return "not_json"
        if r["lat"] is None or r["lon"] is None:
            return "no_location"
        if r["mq7"] is None:
            return "bad_mq7"
        if r["mq135"] is None:
            return "bad_mq135"
        return None
    exp = [(r["partition"], r["offset"], reason(r)) for r in recs if reason(r)]
    same(rows_of(P.payload_quarantine(spark, tables), ["partition", "offset", "reason"]), exp)
    counts = bf.group(recs, lambda r: reason(r) or "ok")
    exp = [(k, len(v), len(v) / len(recs)) for k, v in counts.items()]
    same(rows_of(P.parse_failure_summary(spark, tables)), [tuple(norm(x) for x in e) for e in exp])


def test_batch_export_keeps_repeats(spark, tables):
    rows = bf.readings(tables, dedup=False)
    exp = [(_day(r["ts"]), r["partition"], r["offset"], norm(r["lat"]), norm(r["lon"]), norm(r["mq7"]),
            norm(r["mq135"]), r["city"], norm(r["km"])) for r in rows if r["dangerous"]]
    same(rows_of(P.dangerous_readings_batch_export(spark, tables)), exp)


def test_danger_limit_comparison(spark, tables):
    from airstream.plans.readings import danger_limit_comparison
    rows = bf.readings(tables)
    above = lambda level, limit: level is not None and (level != level or level > limit)
    limits = [(5.0, 5.0), (10.0, 20.0), (1e9, 1e9)]
    for r in danger_limit_comparison(spark, tables, limits).collect():
        hot = [x for x in rows if above(x["mq7"], r["limit_mq7"]) and above(x["mq135"], r["limit_mq135"])]
        places = {repr(x["location"]) for x in hot if x["location"] is not None}
        cities = {x["city"] for x in hot if x["city"] is not None}
        assert (r["dangerous"], r["locations"], r["cities"]) == (len(hot), len(places), len(cities))
        assert abs(r["share"] - len(hot) / len(rows)) < 1e-12
        limits.remove((r["limit_mq7"], r["limit_mq135"]))
    assert not limits
