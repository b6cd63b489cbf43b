"""The profile of payload fields against a recursive walk over every payload."""

from __future__ import annotations

import datetime as dt
import json

import bruteforce as bf
from helpers import rows_of, same
from airstream.operators.fields import field_kinds, field_profile, outline
from airstream.plans.readings import payload_field_profile

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def _walk(value, path=()):
    for name, inner in value.items():
        yield (*path, name), KINDS[type(inner)]
        if isinstance(inner, dict):
            yield from _walk(inner, (*path, name))


def test_profile_of_the_log(spark, tables):
    seen = {}
    for row in bf.records(tables, "air_quality_log"):
        if row["topic"] != "air_quality" or (row["partition"], row["offset"]) in seen:
            continue
        try:
            value = json.loads(bytes(row["value"] or b"").decode("utf-8"))
        except ValueError:
            value = None
        seen[row["partition"], row["offset"]] = (row["timestamp"], set(_walk(value)) if isinstance(value, dict) else ())
    times = {}
    for ts, fields in seen.values():
        for field in fields:
            times.setdefault(field, []).append(ts.replace(tzinfo=None))
    same(rows_of(payload_field_profile(spark, tables)), [(*field, len(t), min(t), max(t)) for field, t in times.items()])


def test_unusual_payloads(spark):
    # Made-up payloads: repeated and escaped names, infinities, lists with objects, deep nesting, and texts that do not count.
    deep = '{"d":' * 900 + "1" + "}" * 900
    texts = ['{"a": 1, "a": {"b": true}, "a": 2}', '{"\\u0061": {"b": null, "": "INF"}, "A ": [{"x": 1}]}', '{"a": +INF, "b": -Infinity, "c": NaN, "d": "NaN"}',
             '{"n": ' + "9" * 900 + "}", '{"\\ud800": 1}', deep, "{}", "", None, "[1]", '{"a": 1', '{"a": 1} {"b": 1}']
    time = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame([(None if t is None else t.encode(), "air_quality", 0, i, time) for i, t in enumerate(texts)] * 2,
                                "value binary, topic string, partition int, offset long, timestamp timestamp")
    rows = field_profile(log).collect()
    got = {(tuple(r["path"]), r["type"]): r["records"] for r in rows if len(r["path"]) < 3 and r["path"][0] != "d"}
    assert got == {(("a",), "number"): 2, (("a",), "object"): 2, (("a", "b"), "boolean"): 1, (("a", "b"), "null"): 1, (("a", ""), "string"): 1,
                   (("A ",), "array"): 1, (("b",), "number"): 1, (("c",), "number"): 1, (("n",), "number"): 1, (("�",), "number"): 1}
    assert max(len(r["path"]) for r in rows) == 900
    assert field_profile(log.limit(0)).count() == 0


def test_fields_are_listed_once_in_order():
    assert field_kinds('{"b": {"c": 1, "c": 2}, "a": []}') == [(("a",), "array"), (("b",), "object"), (("b", "c"), "number")]


def test_payloads_that_differ_in_values_have_one_outline(spark):
    # Made-up payloads: digits, quotes and colons in names and texts, signed infinities, and a very long text.
    texts = ['{"MQ-7": {"level": -1.5e-3}, "a\\"1:2": ["x\\"0", 12, -0], "": "", "n": -INF, "t": true, "\\\\": null}',
             '{"MQ-7": {"level": 88}, "a\\"1:2": ["", 3E+5, 0.25], "": "7:\\\\", "n": -INF, "t": true, "\\\\": null}',
             '{"MQ-7": {"level": 0}, "a\\"1:2": ["' + "\\n1é" * 100000 + '", 1, 1], "": "\\"\\"0", "n": -INF, "t": true, "\\\\": null}']
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(outline("value").alias("o")).distinct().collect()
    assert [r.o for r in rows] == ['{"MQ-7": {"level": 0}, "a\\"1:2": ["", 0, 0], "": "", "n": -INF, "t": true, "\\\\": null}']
    assert all(field_kinds(t) == field_kinds(rows[0].o) for t in texts)
