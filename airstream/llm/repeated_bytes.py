"""Removing long byte strings that occur more than once in a corpus.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else, in the same or another text.  The result is exact.

1. Strings that could be equal are brought together.  Each string's anchor is
   the least hashed 8-byte word among its first ``SPAN`` positions, so equal
   strings have their anchor at the same place.  Neighbouring strings mostly
   share their anchor, which makes a run; a run is filed under a hash of the
   bytes that all strings with this anchor place have in common (the core).
   A run whose core occurs once holds nothing repeated.  Runs that are equal
   as a whole are repeated from end to end.
2. What is left, runs that share a core but differ near an end, is compared
   symbol by symbol.  Runs are lined up at their anchors and their columns
   kept in sequential files.  Going from right to left, each round inserts one
   symbol per run: it updates the sorted order of all suffixes that start in
   this column (a Burrows-Wheeler order, by one stable sort on the new symbol)
   and the common prefixes of neighbours.  A string is repeated where a
   neighbour shares ``length`` bytes.  Memory is some 40 bytes per run however
   long the runs are, since one column is read at a time.

Inserting whole documents column by column would take as many rounds over all
data as the longest document has bytes; runs have at most SPAN + length.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.llm.tables import text_bytes
from airstream.session import written
from airstream.sources.tables import read_table

LENGTH = 200
SPAN = 128  # a power of two, at most LENGTH - 8
MIX = np.uint64(0x9E3779B97F4A7C15)
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def anchored_runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor, as arrays (first start, starts, anchor)."""
    n = len(text) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3
    words = np.ndarray((len(text) - 7,), np.uint64, text, strides=(1,))
    least = (words * MIX) & HIGH | np.arange(len(words), dtype=np.uint64)
    step = 1
    while step < SPAN:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least[:n] & LOW).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    return first, np.diff(np.append(first, n)), anchor[first]


def _runs(length: int):
    digest = xxhash.xxh3_64_digest
    shared = length - SPAN + 1

    def of_batches(batches):
        for batch in batches:
            runs, cores, wholes = [], [], []
            for text in batch.column(1).to_pylist():
                first, starts, anchor = anchored_runs(text, length)
                runs.append((first, starts, anchor - first))
                cores += [digest(text[a:a + shared]) for a in anchor.tolist()]
                wholes += [digest(text[a:b]) for a, b in zip(first.tolist(), (first + starts + length - 1).tolist())]
            if cores:
                first, starts, lead = map(np.concatenate, zip(*runs))
                doc_id = np.repeat(batch.column(0).to_numpy(), [len(r[0]) for r in runs])
                hashes = [np.frombuffer(b"".join(h), np.int64) for h in (cores, wholes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc_id, first, starts.astype(np.int32), lead.astype(np.int32), *hashes)],
                    ["doc_id", "first", "starts", "lead", "core", "whole"])
    return of_batches


def repeated_in_columns(columns, low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the first and the last column where a repeated string starts (-1: none).

    ``columns(c)`` gives the rows' bytes in column c; row r has bytes in columns low[r] to high[r] - 1.
    """
    rows = len(low)
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    first, last = np.full(rows, -1), np.full(rows, -1)
    for c in range(int(high.max()) - 1, int(low.min()) - 1, -1):
        symbol = np.where((low <= c) & (c < high), columns(c).astype(np.uint16) + 1, 0).astype(np.uint16)[order]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        same = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] > 0)) + 1
        shared = np.zeros(rows + 1, np.int32)
        if len(same):
            # The common prefix of two rows is the least one between them in the order of the column before.
            between = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
            shared[same] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], shared
        repeated = order[(common[:-1] >= length) | (common[1:] >= length)]
        first[repeated] = c
        last[repeated] = np.maximum(last[repeated], c)
    return first, last


def _compared(length: int):
    width = SPAN - 1 + length

    def of_partition(batches):
        with tempfile.TemporaryDirectory() as folder:
            files, places = [], []
            for batch in batches:
                if not batch.num_rows:
                    continue
                grid = np.zeros((batch.num_rows, width), np.uint8)
                low = SPAN - 1 - batch.column("lead").to_numpy()
                runs = batch.column("run").to_pylist()
                for row, at, run in zip(grid, low.tolist(), runs):
                    row[at:at + len(run)] = np.frombuffer(run, np.uint8)
                name = f"{folder}/{len(files)}"
                np.ascontiguousarray(grid.T).tofile(name)
                files.append(np.memmap(name, np.uint8, "r", shape=(width, batch.num_rows)))
                places.append((batch.column("doc_id").to_numpy(), batch.column("first").to_numpy(), low,
                               low + np.fromiter(map(len, runs), np.int64, len(runs))))
            if not files:
                return
            doc_id, start, low, high = map(np.concatenate, zip(*places))
            first, last = repeated_in_columns(lambda c: np.concatenate([f[c] for f in files]), low, high, length)
            found = np.flatnonzero(first >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[found]), pa.array((start + first - low)[found]),
                 pa.array((start + last - low + length)[found])], ["doc_id", "start", "stop"])
    return of_partition


def _cut_runs(length: int):
    def of_batches(batches):
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0), batch.column(1), batch.column(2)):
                text, runs = text.as_py(), runs.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc_id, len(runs)), pa.array([r["first"] for r in runs], pa.int64()),
                     pa.array([r["lead"] for r in runs], pa.int32()), pa.array([r["core"] for r in runs], pa.int64()),
                     pa.array([text[r["first"]:r["first"] + r["starts"] + length - 1] for r in runs], pa.binary())],
                    ["doc_id", "first", "lead", "core", "run"])
    return of_batches


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (doc_id, start, stop) covered by strings that occur elsewhere too; ranges may overlap."""
    if length < SPAN + 8:
        raise ValueError(f"length must be at least {SPAN + 8}")
    texts = documents.select("doc_id", text_bytes())
    runs = texts.mapInArrow(_runs(length), "doc_id long, first long, starts int, lead int, core long, whole long")
    core = Window.partitionBy("core")
    alike = core.orderBy("whole")
    marked = written(
        runs.withColumns({"before": F.lag("whole").over(alike), "after": F.lead("whole").over(alike),
                          "low": F.min("whole").over(core), "high": F.max("whole").over(core)})
        .where("before is not null or after is not null")
        .select("doc_id", "first", "starts", "lead", "core",
                F.expr("coalesce(before = whole, false) or coalesce(after = whole, false)").alias("copied"),
                F.expr("low < high and coalesce(before <> whole, true)").alias("open")), "runs")
    open_runs = (marked.where("open").groupBy("doc_id")
                 .agg(F.collect_list(F.struct("first", "starts", "lead", "core")).alias("runs")))
    compared = (texts.join(open_runs, "doc_id").select("doc_id", "text", "runs")
                .mapInArrow(_cut_runs(length), "doc_id long, first long, lead int, core long, run binary")
                .repartition("core").mapInArrow(_compared(length), "doc_id long, start long, stop long"))
    copied = marked.where("copied").select("doc_id", F.col("first").alias("start"),
                                           (F.col("first") + F.col("starts") + length - 1).alias("stop"))
    return copied.unionByName(compared)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given byte ranges, and how many separate ranges that removes."""
    kept, at, removed = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not removed:
            kept.append(text[at:start])
            removed += 1
        at = max(at, stop)
    return b"".join(kept) + text[at:], removed


def without_repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document as (doc_id, n_bytes, n_removed, n_spans, kept): ``kept`` is what remains, as bytes.

    Cuts may split a character, so ``kept`` need not be valid UTF-8.  Null and
    empty texts have 0 bytes; texts shorter than ``length`` stay whole.  Rows
    that repeat a doc_id count as copies of each other and share their cuts.
    An empty table gives no rows; other columns are ignored.
    """
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def of_batches(batches):
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                cuts = [(s["start"], s["stop"]) for s in spans.as_py() or ()]
                text, n = without_spans(text.as_py(), cuts)
                kept.append(text)
                removed.append(n)
            sizes = pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64())
            left = pa.array([len(t) for t in kept], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pc.subtract(sizes, left), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (documents.select("doc_id", text_bytes()).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(of_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what removing all repeated 200-byte strings leaves, with its SHA-256."""
    return (without_repeated_bytes(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
