"""Which fields payloads carry, whatever their names and depth.

Payloads of one producer mostly differ in their values only.  Records are counted
per outline, the payload without its values, and only the distinct outlines are
taken apart.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.functions import payload as P
from airstream.operators import readings as R

FIELDS = "array<struct<path: array<string>, type: string>>"
_ARROW_FIELDS = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("type", pa.string())]))
# The rest of a JSON string after its first quote.
_TO_QUOTE = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
# All up to the next text or number that is a value, names with the digits in them included, and this value.
_NEXT_VALUE = rf'\G((?:[^"0-9-]++|"{_TO_QUOTE}\s*+:|-[^0-9])*+)(?:("){_TO_QUOTE}|-?[0-9][0-9.eE+-]*+)'
_STRING_OR_INFINITE = re.compile(r'("(?:[^"\\]|\\.)*")|[+-](?:INF|Infinity)')


class _Members(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


def _kind(value: object) -> str:
    if value is None:
        return "null"
    for kind, types in (("object", _Members), ("array", list), ("string", str), ("boolean", bool)):
        if isinstance(value, types):
            return kind
    return "number"


def _members(text: str) -> _Members:
    # Numbers stay short whatever their digits: only their kind matters.
    read = json.JSONDecoder(object_pairs_hook=_Members, parse_int=float, strict=False).decode
    try:
        return read(text)
    except ValueError:  # Spark also reads infinities with a sign, and -INF, as numbers
        return read(_STRING_OR_INFINITE.sub(lambda found: found[1] or "0", text))


def field_kinds(text: str) -> list[tuple[tuple[str, ...], str]]:
    """Distinct (path, type) of all fields of a JSON object and of objects directly inside objects, in order.

    Half of a surrogate pair in a name, which no text can hold, becomes U+FFFD.
    """
    found, waiting = set(), [((), _members(text))]
    while waiting:
        path, members = waiting.pop()
        for name, value in members:
            inner = (*path, re.sub("[\ud800-\udfff]", "�", name))
            found.add((inner, _kind(value)))
            if isinstance(value, _Members):
                waiting.append((inner, value))
    return sorted(found)


def outline(payload: Column | str) -> Column:
    """A JSON object's text with its text values emptied and its numbers set to 0; names and kinds stay."""
    # One pass puts a 0 in place of every value, after two quotes for a text, which nothing else in JSON looks like.
    return F.replace(F.regexp_replace(payload, _NEXT_VALUE, r"$1$2$2\0"), F.lit('""0'), F.lit('""'))


def field_profile(log: DataFrame) -> DataFrame:
    """Per path and type of a payload field: records that carry it, and the first and last time of these.

    Payloads that are not one complete JSON object are left out; incomplete
    readings count.  Arrays are not entered.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [[{"path": path, "type": kind} for path, kind in field_kinds(text)] for text in batch.column("outline").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(fields, _ARROW_FIELDS), *batch.columns[1:]], ["fields", "n", "first", "last"])

    parsed = P.with_reading(R.topic_rows(log).select("partition", "offset", F.col("timestamp").alias("ts"), "value"))
    outlines = R.one_per_record(parsed.where(~P.malformed_given_reading("value", "reading"))
                                .select("partition", "offset", "ts", outline(F.col("value").cast("string")).alias("outline")))
    alike = outlines.groupBy("outline").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    listed = alike.mapInArrow(of_batches, f"fields {FIELDS}, n long, first timestamp, last timestamp")
    return (listed.select(F.inline("fields"), "n", "first", "last").groupBy("path", "type")
            .agg(F.sum("n").alias("records"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts")))
