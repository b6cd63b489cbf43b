"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df, cols=None, places=6):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def same(actual, expected):
    a = sorted(actual, key=repr)
    e = sorted(expected, key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}; first extra: {set(a) ^ set(e) and sorted(set(a) ^ set(e), key=repr)[:5]}"
    assert a == e, f"differences: {sorted(set(a) ^ set(e), key=repr)[:5]}"
