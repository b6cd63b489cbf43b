"""Columns of the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, a null text as an empty one."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")
