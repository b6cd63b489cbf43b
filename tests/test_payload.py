"""Which payloads count as readings, and which of their fields; all payloads are made up."""

import pytest
from pyspark.sql import functions as F

from airstream.functions.payload import malformed, malformed_given_reading, parse_reading, reading_fields, with_reading
from airstream.operators.geo import gazetteer_problems
from airstream.operators.summaries import grid_cells, level_histogram

GOOD = ('{"location": [1.0, 2], "MQ-7": {"pollution_level": 7}, "MQ-135": {"pollution_level": 8.5}, '
        '"nearest_city": "A", "distance_to_city_km": 3}')
FULL = ([1.0, 2.0], 7.0, 8.5, "A", 3.0)
NONE = (None,) * 5
NAMES = ("location", "mq7", "mq135", "nearest_city", "distance_km")

CASES = [
    (GOOD, FULL), (f" {GOOD}\n", FULL), (GOOD[:-1] + ', "x": {"y": {}}}', FULL),
    (f"{GOOD} trailing", NONE), (GOOD + GOOD, NONE), (f"{GOOD},{GOOD}", NONE), (f"[{GOOD}]", NONE), (f"{GOOD}}}", NONE),
    (f"{GOOD}],[{GOOD}", NONE), (GOOD + '}, {"v": 1', NONE), (GOOD.replace('"', "'"), NONE), (GOOD[:-2], NONE), ("null", NONE), ("5", NONE),
    (GOOD.replace('"A"', "5"), (*FULL[:3], None, 3.0)), (GOOD.replace('"A"', '{"a": 1}'), (*FULL[:3], None, 3.0)),
    (GOOD.replace('"A"', "null"), (*FULL[:3], None, 3.0)), (GOOD.replace("7}", '"NaN"}'), (FULL[0], None, *FULL[2:])),
    (GOOD.replace("8.5", '"-Infinity"'), (*FULL[:2], None, *FULL[3:])), (GOOD.replace("2]", '"NaN"]'), (None, *FULL[1:])),
    (GOOD.replace("7}", '"high"}'), (FULL[0], None, *FULL[2:])), (GOOD.replace("km\": 3", 'km": "INF"'), (*FULL[:4], None)),
    (GOOD.replace('"A"', '"NaN"'), (*FULL[:3], "NaN", 3.0)),
    # Fields after the object, also under the names that the parser's own wrapping uses.
    (GOOD + ',"w":1', NONE), (GOOD + ',"v":{"nearest_city":"B"}', NONE), (GOOD + '],"w":[1', NONE), (GOOD + '],"v":[{"nearest_city":"B"}', NONE),
    (GOOD[:-1] + ', "x": [{"y": 1}]}', FULL), (GOOD[:-1] + ', "x": [{"y": 1} ]', NONE), ("", NONE), (" ", NONE),
    # Plain characters spelled as escapes.
    (GOOD.replace('nearest_city": "A"', 'nearest\\u005fcity": 5'), (*FULL[:3], None, 3.0)),
    (GOOD.replace('nearest_city": "A"', 'nearest\\u005fcity": "\\u0041"'), FULL),
    (GOOD.replace("7}", '"\\u004eaN"}'), (FULL[0], None, *FULL[2:])),
]


@pytest.mark.parametrize("by_row", [True, False])
def test_strict_parsing(spark, by_row):
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, value string")
    parsed = with_reading(table) if by_row else table.withColumn("reading", parse_reading("value"))
    fields = reading_fields("reading")
    rows = parsed.select("i", *[fields[n].alias(n) for n in NAMES]).collect()
    assert {CASES[r.i][0]: tuple(r)[1:] for r in rows} == dict(CASES)


def test_a_payload_without_reading_is_malformed(spark):
    table = spark.createDataFrame([(text,) for text, _ in CASES], "value string")
    rows = with_reading(table).select("value", malformed("value").alias("m"), malformed_given_reading("value", "reading").alias("g")).collect()
    assert [r.value for r in rows if r.m != r.g or r.m != (dict(CASES)[r.value] == NONE)] == []


def test_extreme_coordinates_and_levels(spark):
    rows = [(3e8, float("-inf"), 6.0, 6.0, True), (-1e-17, 0.05, -1e-17, 1e300, False), (float("nan"), 1.0, None, None, False)]
    readings = spark.createDataFrame(rows, "lat double, lon double, mq7 double, mq135 double, dangerous boolean")
    assert {(r.cell_lat, r.cell_lon): r.readings for r in grid_cells(readings).collect()} == {(2 ** 31 - 1, -2 ** 31): 1, (-1, 0): 1}
    buckets = {(r.sensor, r.bucket_low) for r in level_histogram(readings).collect()}
    assert buckets == {("MQ-7", 5.0), ("MQ-7", -5.0), ("MQ-135", 5.0), ("MQ-135", 1e300)}


def test_names_are_compared_case_folded(spark):
    rows = [(1, "Straße", 1.0, 1.0), (2, " STRASSE ", 2.0, 2.0), (3, "Strase", 3.0, 3.0)]
    found = gazetteer_problems(spark.createDataFrame(rows, "city_ord int, city string, city_lat double, city_lon double"))
    assert [(r.city_ord, r.problem, r.earlier_ord) for r in found.orderBy(F.col("city_ord")).collect()] == [(2, "duplicate_name", 1)]
