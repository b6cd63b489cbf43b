"""Small operators: decode, parse, flatten, encode and count."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from airstream.operators import readings as R
from airstream.operators.geo import load_gazetteer
from airstream.operators.publish import assemble_reading, reading_json

levels = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
coords = st.floats(min_value=-90, max_value=90, allow_nan=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(coords, coords, levels, levels, st.one_of(st.none(), st.text(max_size=8))),
                min_size=1, max_size=20))
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "lat double, lon double, mq7 double, mq135 double, city string") \
        .withColumn("km", F_lit_double())
    enc = df.select(reading_json(assemble_reading("lat", "lon", "mq7", "mq135", "city", "km")).alias("value"))
    back = R.flatten_readings(R.parse_readings(enc)).collect()
    for (lat, lon, m7, m135, city), r in zip(rows, back):
        assert list(r["location"]) == [lat, lon]
        got = r["MQ-7"]["pollution_level"] if r["MQ-7"] is not None else None
        assert (got is None and m7 is None) or (math.isnan(got) and math.isnan(m7)) or got == m7
        assert r["nearest_city"] == city


def F_lit_double():
    from pyspark.sql import functions as F
    return F.lit(2.5)


def test_decode_count_and_gazetteer(spark):
    env = spark.createDataFrame([(b"abc",), (None,), (b"\xff",)], "value binary")
    assert [r["value"] for r in R.decode_payload(env).collect()] == ["abc", None, "�"]
    assert R.message_count(R.with_unit_count(env)).collect()[0]["message_count"] == 3
    places = spark.createDataFrame([(2, "B", "1.5", 2.0), (1, "A", None, 3.0)], "o long, n string, la string, lo double")
    g = load_gazetteer(places, name="n", lat="la", lon="lo", order="o").collect()
    assert [(r["city_ord"], r["city"], r["city_lat"]) for r in g] == [(2, "B", 1.5)]
    parsed = json.loads('{"a": NaN}')
    assert math.isnan(parsed["a"])


def test_standalone_and_reading_based_checks_agree(spark):
    from airstream.functions import payload as P
    good = b'{"location": [1.0, 2.0], "MQ-7": {"pollution_level": 7}, "MQ-135": {"pollution_level": NaN}}'
    # Made-up payloads covering every quarantine reason.
    cases = [(None, "null_value"), (b"", "empty"), (b'{"location": [1.0, \xff2.0]}', "bad_utf8"),
             (b"ERR sensor timeout", "not_json"), (good[:40], "not_json"), (b'{"MQ-7": {"pollution_level": 1}}', "no_location"),
             (good.replace(b"7}", b'"high"}'), "bad_mq7"), (good.replace(b', "MQ-135": {"pollution_level": NaN}', b""), "bad_mq135"),
             (good, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "value binary")
    out = P.with_reading(df).select(P.quarantine_reason("value").alias("a"),
                                    P.reason_given_reading("value", "reading").alias("b"),
                                    P.malformed("value").alias("m"),
                                    P.malformed_given_reading("value", "reading").alias("n")).collect()
    assert [r["a"] for r in out] == [c for _, c in cases]
    assert [r["b"] for r in out] == [c for _, c in cases]
    assert [r["m"] for r in out] == [r["n"] for r in out] == [c in ("null_value", "empty", "bad_utf8", "not_json")
                                                              for _, c in cases]
