"""Removing passages that later documents repeat from earlier ones, line by line.

Overlapping documents are found through shared passages: a line, or a run of
neighbouring short ones, long enough that texts hardly share it by chance.
Each passage of a document nominates the first document (smallest doc_id) that
holds it.  So a passage found in a million documents nominates one pair for
each of them, never all pairs, and none is too frequent to count.

Each nominated pair is aligned with a patience diff over line hashes: lines
that occur once in both texts anchor the alignment, which then grows from the
anchors and recurs between them.  Aligned common blocks of 40 characters or
more are deleted from the later document, and so is every other run of that
length that the first document holds too: passages that stand twice in either
text or in another order.  The text survives in the first document that holds
it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.session import written
from airstream.sources.tables import read_table

PASSAGE_CHARS = 40
SALTS = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))


def aligned_lines(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """Pairs (index in old, index in new) of equal lines in a patience diff, in order."""
    found = []
    ranges = [(0, len(old), 0, len(new))]
    while ranges:
        a, a_end, b, b_end = ranges.pop()
        while a < a_end and b < b_end and old[a] == new[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once_old, once_new = Counter(old[a:a_end]), Counter(new[b:b_end])
        at = {line: i for i, line in enumerate(old[a:a_end], a) if once_old[line] == 1}
        both = [(at[line], j) for j, line in enumerate(new[b:b_end], b) if once_new[line] == 1 and line in at]
        if not both:
            continue
        # Longest run of anchors that rises in both texts; the next range starts at the anchor itself.
        tails, tail_at, before = [], [], []
        for k, (i, _) in enumerate(both):
            n = bisect_left(tails, i)
            tails[n:n + 1], tail_at[n:n + 1] = [i], [k]
            before.append(tail_at[n - 1] if n else -1)
        k = tail_at[-1]
        while k >= 0:
            i, j = both[k]
            ranges.append((i, a_end, j, b_end))
            a_end, b_end, k = i, j, before[k]
        ranges.append((a, a_end, b, b_end))
    return sorted(found)


def passages(lines: np.ndarray, chars: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest runs of ``least`` characters that begin or end at each line.

    Line feeds within a run count.  Every line of a run of that length or more
    is in one of these that lies within the run.
    """
    n = len(lines)
    at = np.concatenate([[0], np.cumsum(chars.astype(np.int64) + 1)])
    start = np.concatenate([np.arange(n), np.searchsorted(at, at[1:] - least - 1, "right") - 1])
    end = np.concatenate([np.searchsorted(at, at[:-1] + least + 1), np.arange(1, n + 1)])
    inside = (start >= 0) & (end <= n)
    start, end = start[inside], end[inside]
    # Prefix sums of a polynomial modulo 2^64, shifted back to the run's start; a single line keeps its hash.
    power = np.cumprod(np.full(n, BASE, np.uint64)) * INVERSE
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.uint64) * power)])
    back = np.cumprod(np.full(n, INVERSE, np.uint64)) * BASE
    return start, end, ((sums[end] - sums[start]) * back[start]).astype(np.int64)


def repeated_lines(old: np.ndarray, new: np.ndarray, old_chars: np.ndarray, chars: np.ndarray, least: int) -> list[int]:
    """Indexes in ``new`` of all lines in runs of ``least`` characters or more that ``old`` holds as well."""
    gone, block, last = np.zeros(len(new), bool), [], None
    for pair in [*aligned_lines(old.tolist(), new.tolist()), (None, None)]:
        if last is None or pair != (last[0] + 1, last[1] + 1):
            if block and chars[block].sum() + len(block) - 1 >= least:
                gone[block] = True
            block = []
        block.append(pair[1])
        last = pair if pair[0] is not None else None
    if np.isin(new[~gone], old).any():
        # An alignment uses each old line once and in order; passages that stand twice or elsewhere are looked up.
        start, end, run = passages(new, chars, least)
        held = np.isin(run, passages(old, old_chars, least)[2])
        edges = np.bincount(start[held], minlength=len(new) + 1) - np.bincount(end[held], minlength=len(new) + 1)
        gone |= np.cumsum(edges)[:-1] > 0
    return np.flatnonzero(gone).tolist()


def _lines(text: str = "text") -> Column:
    return F.split(F.col(text), "\n")


def without_repeated_passages(documents: DataFrame, passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """All columns of ``documents``, with ``text`` shortened, plus n_lines and n_removed_lines.

    Lines are the text between line feeds; white space around a line does not
    matter for comparison.  Null and empty texts stay as they are and have 0
    and 1 lines.  A document whose every line is removed keeps an empty text.
    Of documents with equal text the one with the smallest doc_id stays whole;
    rows that repeat a doc_id count as one document and are treated alike.
    A passage has at least ``passage_chars`` characters, line feeds within it
    included.  An empty table gives no rows.  Columns of ``documents`` named n_lines or
    n_removed_lines are replaced.
    """
    @F.pandas_udf("array<long>")
    def hashes(lines: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([np.unique(passages(*text, passage_chars)[2]) for text in zip(lines, chars)])

    trimmed = F.transform(_lines(), lambda line: F.trim(line))
    hashed = written(
        documents.where(F.length("text") > 0).select("doc_id", trimmed.alias("line"))
        .select("doc_id", F.transform("line", lambda x: F.xxhash64(x)).alias("lines"),
                F.transform("line", lambda x: F.length(x)).alias("chars"))
        .dropDuplicates(["doc_id"]).withColumn("passages", hashes("lines", "chars")), "line_hashes")
    # A third of all documents may hold one passage: its documents are dealt over SALTS parts, joined part by part.
    held = hashed.select("doc_id", F.explode("passages").alias("passage"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    parts = held.groupBy("passage", "salt").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    first = (parts.groupBy("passage").agg(F.min("low").alias("first"), F.max("high").alias("last"))
             .where("first < last").select("passage", "first"))
    nominated = parts.select("passage", "salt").join(first, "passage")
    pairs = held.join(nominated, ["passage", "salt"]).where("first < doc_id").select("doc_id", "first").distinct()

    @F.pandas_udf("array<int>")
    def repeats(old: pd.Series, new: pd.Series, old_chars: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([repeated_lines(*pair, passage_chars) for pair in zip(old, new, old_chars, chars)])

    cut = (pairs.join(hashed.drop("passages"), "doc_id")
           .join(hashed.select(F.col("doc_id").alias("first"), F.col("lines").alias("old"), F.col("chars").alias("old_chars")),
                 "first")
           .select("doc_id", repeats("old", "lines", "old_chars", "chars").alias("cut"))
           .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("_cut"))
           .where(F.size("_cut") > 0))

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_cut"))
        return F.concat_ws("\n", F.transform(kept, lambda i: F.get(lines, i)))

    # The one-element array binds the split lines once; without it every kept line would split the text again.
    shortened = F.transform(F.array(_lines()), rest)[0]
    return (documents.drop("n_lines", "n_removed_lines").join(cut, "doc_id", "left")
            .withColumns({"n_lines": F.coalesce(F.size(_lines()), F.lit(0)).cast("long"),
                          "n_removed_lines": F.coalesce(F.size("_cut"), F.lit(0)).cast("long"),
                          "text": F.when(F.col("_cut").isNull(), F.col("text")).otherwise(shortened)})
            .drop("_cut"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return (without_repeated_passages(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_lines", "n_removed_lines", "text"))
