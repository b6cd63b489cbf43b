"""Near-duplicate texts by SimHash, found with covering locality-sensitive hashing.

A text's 64-bit fingerprint takes, per bit, the majority over the hashes of
its word shingles.  Texts are linked when their fingerprints differ in at
most ``max_distance`` bits, and groups are the connected components.

Finding the links: a family of bit masks is built so that for any two
fingerprints within the distance, some mask covers none of the bits in which
they differ.  Both then have the same masked value, so every such pair meets
in one of the tables; nothing is left to chance.

Equal fingerprints are collapsed before the search, so thousands of exact
copies cost one entry.  Inside the tables' buckets no pairs are formed
either: two fingerprints at most two bits apart share a value that is at most
one bit away from both, so each candidate is filed under its 65 nearest
values and linked to the smallest fingerprint filed there.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.components import components
from airstream.llm.tables import text_bytes
from airstream.session import written
from airstream.sources.tables import read_table

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: ASCII letters lower-cased, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    last = min(shingle_words, len(words)) - 1
    starts = [0, *[end + 1 for end in ends[:len(ends) - last - 1]]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts, ends[last:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    # Eight one-byte counters to a machine word: sums of up to 255 rows cannot carry into the next counter.
    words_of_bits = bits.view(np.uint64)
    counts = sum(np.add.reduce(words_of_bits[i:i + 255], axis=0).view(np.uint8).astype(np.int64)
                 for i in range(0, len(bits), 255))
    return int.from_bytes(np.packbits(2 * counts > len(bits)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) with the fingerprint as a signed 64-bit number; a null text counts as empty."""
    def of_batches(batches):
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return documents.select("doc_id", text_bytes()).mapInArrow(of_batches, "doc_id long, bits long")


def covering_masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks of which, for any ``max_distance`` bits, at least one covers none of them.

    Bit i carries a non-zero vector over {0, 1} with max_distance + 1
    elements; a mask belongs to each non-zero vector v and covers the bits
    whose vector has an odd product with v.  Fewer equations than elements
    always leave a v with even products for all differing bits.
    """
    kinds = 2 ** (max_distance + 1) - 1
    masks = []
    for v in range(1, kinds + 1):
        mask = sum(1 << i for i in range(BITS) if bin(v & (i % kinds + 1)).count("1") % 2)
        masks.append(mask - 2 ** BITS if mask >= 2 ** (BITS - 1) else mask)
    return masks


def near_links(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` within ``max_distance`` (0 to 2) of each other."""
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    masked = F.array(*[F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(mask)).alias("key"))
                       for i, mask in enumerate(covering_masks(max_distance))])
    filed = values.select("bits", F.explode(masked).alias("at")).select("bits", "at.table", "at.key")
    shared = (filed.groupBy("table", "key").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
              .where("low <> high").select("table", "key"))
    candidates = filed.join(shared, ["table", "key"], "left_semi").select("bits").distinct()
    flips = F.array(F.lit(0), *[F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)])
    met = (candidates.select("bits", F.explode(flips).alias("flip"))
           .select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"))
           .groupBy("middle").agg(F.collect_set("bits").alias("members")).where(F.size("members") > 1))
    # Members of one middle are at most two bits apart; at distance one the middle itself is a member.
    hub = F.array_min("members") if max_distance == 2 else F.when(F.array_contains("members", F.col("middle")),
                                                                 F.col("middle"))
    return (met.select(hub.alias("a"), F.explode("members").alias("b"))
            .where(F.col("a").isNotNull() & (F.col("a") != F.col("b"))).distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and component_id, the smallest doc_id of its group.

    Texts without words (null, empty, white space) share fingerprint 0 and so
    form one group.  Repeated doc_ids give a row each.  An empty table gives
    no rows; other columns are ignored.
    """
    prints = written(fingerprints(documents, shingle_words), "fingerprints")
    return (prints.join(_groups(prints, max_distance), "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """(bits, label, component_id) of every fingerprint; component_id is null where no member has a doc_id."""
    values = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    if max_distance:
        grouped = components(near_links(values.select("bits"), max_distance))
        values = values.join(grouped.withColumnRenamed("node", "bits"), "bits", "left")
    else:
        values = values.withColumn("label", F.col("bits"))
    values = values.select("bits", "first", F.coalesce("label", "bits").alias("label"))
    smallest = values.groupBy("label").agg(F.min("first").alias("component_id"))
    return values.join(smallest, "label").select("bits", "label", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents whose doc_id is the smallest of their near-duplicate group, columns unchanged.

    Of a group in which no document has a doc_id, one document is kept.
    """
    prints = written(fingerprints(documents, shingle_words), "fingerprints")
    groups = _groups(prints, max_distance)
    first = prints.join(groups, "bits").where("doc_id = component_id").select("doc_id").distinct()
    # Documents without an id are told apart by a row number, written so that it stays the same.
    unnamed = written(documents.where("doc_id is null").withColumn("_row", F.monotonically_increasing_id()), "unnamed")
    rows = fingerprints(unnamed.select(F.col("_row").alias("doc_id"), "text"), shingle_words)
    first_rows = (rows.join(groups.where("component_id is null"), "bits")
                  .groupBy("label").agg(F.min("doc_id").alias("_row")))
    return (documents.join(first, "doc_id", "left_semi").select(documents.columns)
            .unionByName(unnamed.join(first_rows, "_row", "left_semi").select(documents.columns)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
