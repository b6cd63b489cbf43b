"""Decoding and parsing of raw message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.schemas import JSON_OBJECT_CHECK, READING_CHECKED, READING_KINDS

_STRICT = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """The payload as text: UTF-8, with invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_text(value: Column | str = "value") -> Column:
    """True when the bytes are valid UTF-8 (null for a null value)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def parse_reading(value: Column | str = "value") -> Column:
    """Parse a payload into the reading struct.

    Works on binary or string input.  Null, empty, non-UTF-8, truncated or
    non-JSON payloads give null; a field of the wrong type is null on its own
    while the other fields survive; integers widen to double; NaN is a number;
    unknown fields are ignored.
    """
    text = _col(value).cast("string")
    checked = F.from_json(_wrapped(text), READING_CHECKED, _STRICT)
    return F.when(F.is_valid_utf8(text) & _complete(checked, text), _typed(F.get(checked["v"], 0), text))


def _wrapped(text: Column) -> Column:
    """The text as the only element of a list in an object: a field after it breaks the whole, another value adds an element."""
    return F.concat(F.lit('{"v":['), text, F.lit("]}"))


def _complete(checked: Column, text: Column) -> Column:
    """Whether a text parsed in its wrapping is one complete object.

    A flagged text is either incomplete or has a wrongly typed field, whose
    other fields stand.  One in which a list ends after an object might close the
    wrapping itself.  Only these, which are rare, are parsed a second time.
    """
    doubtful = checked["_corrupt"].isNotNull() | text.rlike(r"\}\s*\]")
    return (F.size(checked["v"]) == 1) & (~doubtful | is_json_object(text))


def _typed(reading: Column, text: Column) -> Column:
    """The reading without values that the parser converted from another type.

    It reads quoted NaN and infinities as numbers and any value as a text.
    Texts that may hold such a value are parsed again for the kinds of their values.
    """
    kinds = F.from_json(text, READING_KINDS, _STRICT)

    def quoted(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))

    def number(name: str) -> Column:
        return F.when(~quoted(kinds[name]["pollution_level"]), reading[name]["pollution_level"])

    strict = F.when(reading.isNotNull(), F.struct(
        F.when(~F.exists(kinds["location"], quoted), reading["location"]).alias("location"),
        *[F.when(reading[name].isNotNull(), F.struct(number(name).alias("pollution_level"))).alias(name) for name in ("MQ-7", "MQ-135")],
        F.when(quoted(kinds["nearest_city"]), reading["nearest_city"]).alias("nearest_city"),
        F.when(~quoted(kinds["distance_to_city_km"]), reading["distance_to_city_km"]).alias("distance_to_city_km")))
    # A name or a value may also spell plain characters as escapes.
    converted = (text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
                 | text.rlike(r'"nearest_city"\s*:\s*[^"n\s]|\\u00[0-7]'))
    return F.when(converted, strict).otherwise(reading)


def with_reading(df: DataFrame, value: str = "value", name: str = "reading") -> DataFrame:
    """Append the parsed reading as column ``name``; an ordinary payload is parsed once.

    The parse is its own projection (so generated code evaluates it once), the
    completeness check the next one, and the result passes through a one-row
    generator so that a later filter on the reading's fields cannot be pushed
    beneath it and evaluate the parse a second time.
    """
    text = F.col(value).cast("string")
    parsed = df.withColumn("__checked", F.when(F.is_valid_utf8(text), F.from_json(_wrapped(text), READING_CHECKED, _STRICT)))
    checked = parsed.withColumn("__reading", F.when(_complete(F.col("__checked"), text), _typed(F.get(F.col("__checked")["v"], 0), text)))
    return checked.select(*df.columns, F.inline(F.array(F.struct(F.col("__reading").alias(name)))))


def is_json_object(text: Column | str) -> Column:
    """True when the text holds one complete JSON object and nothing else (NaN allowed).

    No text can close both an object and an array around it, so being a single value in either settles it.
    """
    text = _col(text)
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), JSON_OBJECT_CHECK, _STRICT)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<location: string>>", _STRICT)
    return F.coalesce((F.length(text) > 0) & inside["_corrupt"].isNull() & inside["v"].isNotNull() & (F.size(listed) == 1),
                      F.lit(False))


def reading_fields(reading: Column | str = "reading") -> dict[str, Column]:
    """Flat columns of a parsed reading, keyed by their output names."""
    r = _col(reading)
    loc = r["location"]
    return {
        "location": loc,
        "lat": F.get(loc, 0),
        "lon": F.get(loc, 1),
        "mq7": r["MQ-7"]["pollution_level"],
        "mq135": r["MQ-135"]["pollution_level"],
        "nearest_city": r["nearest_city"],
        "distance_km": r["distance_to_city_km"],
    }


def malformed(value: Column | str = "value") -> Column:
    """True for a payload that is null, empty, not UTF-8 or not one complete JSON object."""
    v = _col(value)
    text = v.cast("string")
    return F.when(v.isNull(), True).when(F.length(v) == 0, True) \
        .when(~F.is_valid_utf8(text), True) \
        .otherwise(~is_json_object(text))


def malformed_given_reading(value: Column | str = "value", reading: Column | str = "reading") -> Column:
    """Like ``malformed``, reusing a reading parsed by ``with_reading``.

    A non-empty, valid UTF-8 payload whose reading is null is not one complete
    JSON object, so no second parse is needed.
    """
    v = _col(value)
    return F.coalesce(v.isNull() | (F.length(v) == 0) | _col(reading).isNull(), F.lit(True))


def reason_given_reading(value: Column | str = "value", reading: Column | str = "reading") -> Column:
    """Like ``quarantine_reason``, reusing a reading parsed by ``with_reading``."""
    v = _col(value)
    f = reading_fields(reading)
    return (F.when(v.isNull(), "null_value")
            .when(F.length(v) == 0, "empty")
            .when(~F.is_valid_utf8(v.cast("string")), "bad_utf8")
            .when(_col(reading).isNull(), "not_json")
            .when(f["lat"].isNull() | f["lon"].isNull(), "no_location")
            .when(f["mq7"].isNull(), "bad_mq7")
            .when(f["mq135"].isNull(), "bad_mq135"))


# Reasons a record cannot yield a complete reading, in the order they are checked.
QUARANTINE_REASONS = ("null_value", "empty", "bad_utf8", "not_json",
                      "no_location", "bad_mq7", "bad_mq135")


def quarantine_reason(value: Column | str = "value", reading: Column | str | None = None) -> Column:
    """The first failing check of a payload, or null when it yields a complete reading."""
    v = _col(value)
    text = v.cast("string")
    r = parse_reading(v) if reading is None else _col(reading)
    f = reading_fields(r)
    loc_ok = f["lat"].isNotNull() & f["lon"].isNotNull()
    return (F.when(v.isNull(), "null_value")
            .when(F.length(v) == 0, "empty")
            .when(~F.is_valid_utf8(text), "bad_utf8")
            .when(~is_json_object(text), "not_json")
            .when(~loc_ok, "no_location")
            .when(f["mq7"].isNull(), "bad_mq7")
            .when(f["mq135"].isNull(), "bad_mq135"))
