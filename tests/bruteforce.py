"""Brute-force re-implementations used as independent checks.

They read the Parquet tables with pandas and compute each result with plain
Python loops over rows: no Spark, no shared code with the library.
"""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pandas as pd

DANGER = 5.0


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def records(folder: str, name: str) -> list[dict]:
    """Rows as dicts, keeping null (None) apart from NaN."""
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    return None


def parse(value):
    """Reading fields of a payload as a dict; every field None when it is not a JSON object."""
    empty = {"location": None, "mq7": None, "mq135": None, "city": None, "km": None}
    if value is None or len(value) == 0:
        return empty
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = dict(empty)
    loc = obj.get("location")
    if isinstance(loc, list):
        vals = [None if e is None else _num(e) for e in loc]
        if all(e is None or _num(e) is not None for e in loc):
            out["location"] = vals
    for key, name in (("MQ-7", "mq7"), ("MQ-135", "mq135")):
        s = obj.get(key)
        if isinstance(s, dict):
            out[name] = _num(s.get("pollution_level"))
    city = obj.get("nearest_city")
    out["city"] = city if isinstance(city, str) else None
    out["km"] = _num(obj.get("distance_to_city_km"))
    return out


def is_dangerous(mq7, mq135) -> bool:
    def above(x):
        return x is not None and (math.isnan(x) or x > DANGER)
    return above(mq7) and above(mq135)


def readings(folder: str, dedup: bool = True) -> list[dict]:
    """One dict per record (topic air_quality, distinct partition/offset) or per row."""
    log = table(folder, "air_quality_log")
    seen = set()
    out = []
    for row in log.itertuples(index=False):
        if dedup:
            if row.topic != "air_quality":
                continue
            k = (row.partition, row.offset)
            if k in seen:
                continue
            seen.add(k)
        r = parse(row.value)
        loc = r["location"]
        r.update(partition=int(row.partition), offset=int(row.offset), ts=row.timestamp, value=row.value,
                 lat=loc[0] if loc and len(loc) > 0 else None,
                 lon=loc[1] if loc and len(loc) > 1 else None)
        r["dangerous"] = is_dangerous(r["mq7"], r["mq135"])
        out.append(r)
    return out


def usable(x):
    return x is not None and not math.isnan(x)


def group(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g


# WGS-84 inverse geodesic by Vincenty's iteration, in plain Python floats.
A_KM, F_ = 6378.137, 1 / 298.257223563
B_KM = A_KM * (1 - F_)


def vincenty_km(lat1, lon1, lat2, lon2, iterations=200):
    u1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    big_l = math.atan2(math.sin(big_l), math.cos(big_l))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(iterations):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
        c = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * F_ * sa * (sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-13:
            break
    else:
        return None
    usq = c2a * (A_KM ** 2 - B_KM ** 2) / B_KM ** 2
    a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = b * ss * (c2sm + b / 4 * (cs * (-1 + 2 * c2sm * c2sm) - b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return B_KM * a * (sigma - ds)


def nearest(lat, lon, cities):
    best = None
    for c in cities:
        km = vincenty_km(lat, lon, c["city_lat"], c["city_lon"])
        if km is None:
            continue
        if best is None or km < best[0] or (km == best[0] and c["city_ord"] < best[1]):
            best = (km, c["city_ord"], c["city"])
    return best


def cities(folder: str) -> list[dict]:
    return [r for r in records(folder, "gazetteer") if r["city_lat"] is not None and r["city_lon"] is not None]
