"""Parsing of end-offset listings: lines of ``topic:partition:end_offset``.

``end_offset`` is the next offset to be written, so a partition holds exactly
``end_offset`` positions; it is taken as listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valid line: topic of ASCII letters, digits, '.', '_' or '-', then two
# decimal numbers, separated by colons.  \z anchors at the very end.
LINE_PATTERN = r"^([A-Za-z0-9._-]+):([0-9]+):([0-9]+)\z"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def parse_listing(listing: DataFrame) -> DataFrame:
    """All lines with ``clean`` text, parsed fields (null when invalid) and ``valid``."""
    clean = strip_one_cr(F.col("line"))
    d = listing.withColumn("clean", clean)
    matched = F.col("clean").rlike(LINE_PATTERN)
    d = d.withColumns({
        "topic": F.when(matched, F.regexp_extract("clean", LINE_PATTERN, 1)),
        "partition": F.when(matched, F.regexp_extract("clean", LINE_PATTERN, 2).try_cast("int")),
        "end_offset": F.when(matched, F.regexp_extract("clean", LINE_PATTERN, 3).try_cast("bigint")),
    })
    return d.withColumn("valid", matched & F.col("partition").isNotNull() & F.col("end_offset").isNotNull())


PARSED_COLUMNS = ["snapshot_id", "line_no", "listed_at", "topic", "partition", "end_offset"]


def valid_lines(listing: DataFrame) -> DataFrame:
    return parse_listing(listing).where(F.col("valid")).select(*PARSED_COLUMNS)


def invalid_lines(listing: DataFrame) -> DataFrame:
    """Non-empty lines that do not parse, with their raw text (empty lines are dropped)."""
    return (parse_listing(listing).where(~F.col("valid") & (F.length("clean") > 0))
            .select("snapshot_id", "line_no", "line"))
