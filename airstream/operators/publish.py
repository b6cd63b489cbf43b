"""Shaping rows for the outgoing topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-finite doubles that the JSON writer quotes; they are written as bare
# tokens (NaN, Infinity, -Infinity), as Python's json module writes them.
_QUOTED_NON_FINITE = r'"(NaN|Infinity|-Infinity)"'


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def to_json_bare_non_finite(struct: Column, numeric_keys: list[str]) -> Column:
    """``to_json`` of a struct, with NaN and infinities of numeric fields unquoted.

    Only values of the listed numeric keys and elements of numeric arrays are
    touched: a quoted token preceded by ``"key":`` or by ``[`` / ``,`` inside an
    array and followed by ``,``, ``]`` or ``}``.  Text values are never changed,
    because a quote inside a JSON string is always escaped.
    """
    js = F.to_json(struct)
    keys = "|".join(k.replace("-", r"\-") for k in numeric_keys)
    fixed = F.regexp_replace(js, rf'("(?:{keys})"):{_QUOTED_NON_FINITE}', r"$1:$2")
    fixed = F.regexp_replace(fixed, rf'(?<=[\[,]){_QUOTED_NON_FINITE}(?=[,\]])', r"$1")
    # The regular expressions run only on the rare texts holding such a token.
    has_token = F.contains(js, F.lit('NaN"')) | F.contains(js, F.lit('Infinity"'))
    return F.when(has_token, fixed).otherwise(js)


READING_NUMERIC_KEYS = ["pollution_level", "distance_to_city_km"]


def location_key(location: Column | str = "location") -> Column:
    """The location array as text, e.g. ``[-1.5, -79.0]`` (null for a null location)."""
    return _col(location).cast("string")


def reading_json(reading: Column | str = "reading") -> Column:
    """The reading struct as one JSON object."""
    return to_json_bare_non_finite(_col(reading), READING_NUMERIC_KEYS)


def assemble_reading(lat: str, lon: str, mq7: str, mq135: str, city: str, km: str) -> Column:
    """The nested reading from flat columns; location is null when either coordinate is."""
    loc = F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), F.array(F.col(lat), F.col(lon)))
    return F.struct(loc.alias("location"),
                    F.struct(F.col(mq7).alias("pollution_level")).alias("MQ-7"),
                    F.struct(F.col(mq135).alias("pollution_level")).alias("MQ-135"),
                    F.col(city).alias("nearest_city"),
                    F.col(km).alias("distance_to_city_km"))


def keyed_by_location(readings: DataFrame) -> DataFrame:
    """``key, value`` rows: the location as text and the reading as JSON."""
    return readings.select(location_key("reading.location").alias("key"),
                           reading_json("reading").alias("value"))


def alert_json(message: Column | str) -> Column:
    """The alert object ``{"message": ...}``."""
    m = F.lit(message) if isinstance(message, str) else message
    return F.to_json(F.struct(m.alias("message")))
