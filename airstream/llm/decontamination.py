"""Finding benchmark items inside training documents.

For each item, the document windows with as many words as the item are
compared with it.  A window's SimHash over its words must lie within ``RADIUS``
bits of the item's: the 64 bits are cut into eight blocks, and two fingerprints
within the radius differ by at most one bit in some block, so items are filed
under every such block value and a join finds all of them.  The pairs found are
then measured exactly: similarity is the weighted Jaccard index of five-word
shingles, each weighing as often as it occurs.

Windows that cannot reach the similarity are never fingerprinted: at least
eight ninths of a window's shingles must be shingles of some item.  A bit
table of fixed size, which never misses one, tells those from the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.words import Words, mixed
from airstream.session import written
from airstream.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15  # fewer than two bits for each of the eight blocks
BLOCKS = 8
TABLE_BITS = 24


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the text's words: lower-cased runs of letters and digits."""
    return Words((text or "").lower().encode("utf-8", "replace")).hashes()


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    n = max(len(words) - SHINGLE + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        total = mixed(total * np.uint64(31) + words[i:i + n])
    return total


def weighted(shingles: np.ndarray) -> list[int]:
    """The shingles as a set: a repeated one is told apart by how often it came before."""
    ordered = np.sort(shingles)
    nth = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    return (ordered + nth.astype(np.uint64)).view(np.int64).tolist()


def simhash(words: np.ndarray) -> int:
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(np.int64)[0])


def _items(batches):
    for batch in batches:
        rows = [(item, words, shingle_hashes(words)) for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                if len(words := word_hashes(text)) >= SHINGLE]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([len(r[1]) for r in rows], pa.int32()),
             pa.array([simhash(r[1]) for r in rows], pa.int64()), pa.array([weighted(r[2]) for r in rows], pa.list_(pa.int64())),
             pa.array([(r[2] >> np.uint64(64 - TABLE_BITS)).tolist() for r in rows], pa.list_(pa.int64()))],
            ["item_id", "size", "bits", "item_shingles", "places"])


def _windows(sizes: list[int], places: np.ndarray):
    """Fingerprints of the item-sized windows that hold enough shingles of items."""
    table = np.zeros(2 ** TABLE_BITS, bool)
    table[places] = True
    packed = np.packbits(table)
    shared = 2 * SIMILARITY / (1 + SIMILARITY)

    def of_batches(batches):
        known = np.unpackbits(packed).view(bool)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = word_hashes(text)
                shingles = shingle_hashes(words)
                found = np.concatenate([[0], np.cumsum(known[shingles >> np.uint64(64 - TABLE_BITS)])])
                for size in sizes if found[-1] else ():
                    # A text a little shorter than the item is compared as a whole.
                    window = min(size - SHINGLE + 1, len(shingles))
                    least = shared * (size - SHINGLE + 1 + window) / 2
                    for at in np.flatnonzero(found[window:] - found[:len(found) - window] >= least - 1e-9).tolist():
                        out.append((doc_id, at, size, simhash(words[at:at + size]), weighted(shingles[at:at + window])))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names)

    names = ["doc_id", "start_word", "size", "bits", "shingles"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
    return of_batches


def _blocks(near: bool):
    """Array of (block, value) of ``bits``; with ``near``, also of all values one bit away."""
    values = []
    for block in range(BLOCKS):
        value = F.shiftrightunsigned("bits", 8 * block).bitwiseAND(F.lit(255))
        values += [F.struct(F.lit(block).alias("block"), value.bitwiseXOR(F.lit(flip)).alias("value"))
                   for flip in ([0, *[1 << i for i in range(8)]] if near else [0])]
    return F.explode(F.array(*values)).alias("at")


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain an item: doc_id, item_id, similarity, start_word (of the best window) and n_words.

    Items and documents with null texts or fewer than five words match
    nothing.  Equal items are each reported.  Rows that repeat a doc_id count
    as one document.  Empty tables give no rows; other columns are ignored.
    """
    items = written(benchmark.select("item_id", "text").mapInArrow(
        _items, "item_id long, size int, bits long, item_shingles array<long>, places array<long>"), "items")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    # At most 2^TABLE_BITS different places, however many items there are.
    places = items.select(F.explode("places").alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)
    windows = documents.select("doc_id", "text").mapInArrow(
        _windows(sizes, places), "doc_id long, start_word long, size int, bits long, shingles array<long>")
    probes = windows.select("*", _blocks(near=False)).select("doc_id", "start_word", "size", "bits", "shingles", "at.*")
    filed = (items.select("item_id", "size", F.col("bits").alias("item_bits"), "item_shingles", _blocks(near=True))
             .select("item_id", "size", "item_bits", "item_shingles", "at.*"))
    shared, total = F.size(F.array_intersect("shingles", "item_shingles")), F.size("shingles") + F.size("item_shingles")
    return (probes.join(filed, ["size", "block", "value"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
            .select("doc_id", "item_id", "size", "start_word", (shared / (total - shared)).alias("similarity"))
            .where(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "size")).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"),
                    F.col("best.size").cast("long").alias("n_words")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, columns unchanged; those without a doc_id all stay."""
    return documents.join(leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
