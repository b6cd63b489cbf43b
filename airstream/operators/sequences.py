"""Ordered per-key sequences without whole-key windows.

A window over ``partitionBy(key)`` puts every row of a key into one task; with
one station holding a tenth of all readings, or one topic partition holding
billions of offsets, that task would not finish.  The operators here window
over ``(key, bucket)`` instead, where the bucket is a coarse, order-preserving
slice of the sort order (an hour of time, a block of offsets), and stitch the
bucket edges together with a small per-bucket summary: one row per key and
bucket, joined back on the same columns the window is partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstream.functions.timecols import time_bucket

_B = "__bucket"
_RN = "__rn"


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value in the previous row of the key.

    Rows of a key are ordered by ``order`` (which must make them unique), and
    ``bucket`` must not decrease along that order.  The first row of a key
    gets nulls.
    """
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.withColumns({**{prefix + c: F.lag(c).over(w) for c in cols},
                       _RN: F.row_number().over(w)})
    # Last row of every (key, bucket), then the last row of the previous
    # non-empty bucket of the same key.
    last = d.groupBy(*keys, _B).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__last"))
    prior = last.select(*keys, _B, F.lag("__last").over(Window.partitionBy(*keys).orderBy(_B)).alias("__prior"))
    j = d.join(prior, on=[*keys, _B], how="left")
    j = j.withColumns({prefix + c: F.when(F.col(_RN) == 1, F.col("__prior")[c]).otherwise(F.col(prefix + c))
                       for c in cols})
    return j.drop(_B, _RN, "__prior")


def with_prior_max(df: DataFrame, keys: list[str], order: str, bucket: Column, col: str,
                   out: str) -> DataFrame:
    """Add ``out``: the greatest ``col`` among rows of the key with a smaller ``order`` value.

    Rows sharing an ``order`` value do not see each other.  Null for the first.
    """
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn(out, F.max(col).over(w))
    per_bucket = d.groupBy(*keys, _B).agg(F.max(col).alias("__bmax"))
    prior = per_bucket.select(*keys, _B, F.max("__bmax").over(
        Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias("__prior"))
    j = d.join(prior, on=[*keys, _B], how="left")
    j = j.withColumn(out, F.greatest(F.col(out), F.col("__prior")))
    return j.drop(_B, "__prior")


def with_running_max(df: DataFrame, keys: list[str], order: list[str], bucket: Column, col: str,
                     out: str) -> DataFrame:
    """Add ``out``: the greatest ``col`` among rows of the key up to and including this one."""
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn(out, F.max(col).over(w))
    per_bucket = d.groupBy(*keys, _B).agg(F.max(col).alias("__bmax"))
    prior = per_bucket.select(*keys, _B, F.max("__bmax").over(
        Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias("__prior"))
    j = d.join(prior, on=[*keys, _B], how="left")
    j = j.withColumn(out, F.greatest(F.col(out), F.col("__prior")))
    return j.drop(_B, "__prior")


def with_rank(df: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the row's place (from 1) among the rows of its key, in the order of ``order``."""
    d = df.withColumn(_B, bucket)
    d = d.withColumn(_RN, F.row_number().over(Window.partitionBy(*keys, _B).orderBy(*order)).cast("long"))
    sizes = d.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__size"))
    before = sizes.select(*keys, _B, F.sum("__size").over(
        Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    return (d.join(before, [*keys, _B]).withColumn(out, F.col(_RN) + F.coalesce("__before", F.lit(0)))
            .drop(_B, _RN, "__before"))


def first_at_or_after(df: DataFrame, keys: list[str], order: list[str], at: Column, seconds: int, out: str) -> DataFrame:
    """For every row, ``out``: the first row of its key (a struct of ``order``) whose time is ``at`` or later.

    ``order`` starts with the timestamp and makes rows unique; ``seconds`` is the
    width of the buckets.  Returns keys, order and ``out``, null where no row follows.
    """
    time = F.col(order[0])
    rows = df.select(*keys, *order, time.alias("__time"), F.struct(*order).alias("__row"))
    asked = df.select(*keys, *order, at.alias("__time"), F.lit(None).cast(rows.schema["__row"].dataType).alias("__row"))
    both = rows.unionByName(asked).withColumn(_B, time_bucket("__time", seconds))
    # From the latest time backwards, rows before the questions asked at their time.
    back = (Window.partitionBy(*keys, _B).orderBy(F.desc("__time"), F.col("__row").isNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    here = both.withColumn(out, F.min("__row").over(back)).where(F.col("__row").isNull())
    later = (both.groupBy(*keys, _B).agg(F.min("__row").alias("__least"))
             .select(*keys, _B, F.min("__least").over(Window.partitionBy(*keys).orderBy(F.desc(_B))
                                                      .rowsBetween(Window.unboundedPreceding, -1)).alias("__later")))
    return here.join(later, [*keys, _B]).select(*keys, *order, F.coalesce(out, "__later").alias(out))
