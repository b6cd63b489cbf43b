"""Packing documents into training sequences with related documents side by side.

Every document becomes its token ids plus an end token.  Full windows of a
long document are sequences of their own; what remains of each document (its
rest) is indexed for retrieval.  The index is split by content over shards of
bounded size: rests are ordered by their most telling tokens, which brings related
ones into one shard however large the corpus is.  In a shard, a seed opens a sequence and BM25 over
token ids ranks the rests not yet used; the best ones fill the window, the
last one cut to fit, and its remainder seeds the next sequence.  So only the
last sequence of a shard can have room left.

Document frequencies for BM25 are counted over all rests of the corpus, a
table no larger than the tokenizer's vocabulary.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from airstream.llm.tables import text_bytes
from airstream.session import written
from airstream.sources.tables import read_table

WINDOW = 2048
END_ID = 1
SHARD_DOCUMENTS = 2000
SAMPLED_PER_SHARD, MOST_SAMPLED = 100, 2_000_000
CACHED_PIECES = 1_000_000
PART_BYTES = 8_000_000  # of texts whose words are looked up together
K1, B = 1.2, 0.75
FREQUENT = 10  # one rest in so many
BORDER = np.uint32(0xFFFFFFFF)

LETTERS, SIGNS, SPACE = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{}~", r" \t-\r"
COMMON = f"{LETTERS}{SIGNS}0-9"  # without "|", which special tokens hold
# Words with any other character, whose ids only the tokenizer's own normalizing and splitting give.
OTHER_WORDS = re.compile(f"(?<![^{SPACE}])([{COMMON}]*+[^{COMMON}{SPACE}][^{SPACE}]*+)")
PIECES = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[0-9]|[{SIGNS}]+|\n")  # a line feed ends a word


class TokenIds:
    """Token ids of UTF-8 texts, remembering those of each piece of a word.

    Exact for byte-level BPE tokenizers that lower-case, put every run of letters, digit,
    run of signs and English contraction on its own, and mark the ends of these pieces in
    their tokens.  Words with characters outside COMMON go to the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        model = self.tokenizer.model
        self.of_pieces = Tokenizer(model)
        self.of_pieces.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith(model.end_of_word_suffix)]] = True
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.accented = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end token after each, and where each text's ids stop."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        words = split.flatten().dictionary_encode()
        ids, start, length = self.of_words(words.dictionary)
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        word = np.insert(words.indices.to_numpy(), ends, len(start) - 1)
        lengths = length[word]
        stop = np.cumsum(lengths)
        at = np.repeat(start[word] - stop + lengths, lengths)
        at += np.arange(len(at))
        return ids[at], stop[ends + np.arange(len(ends))]

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and length of each word's part of them; the end token follows as a last word."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_buffer().to_pybytes()
        parts = OTHER_WORDS.split(lines.decode("utf-8", "replace") + "\n" * (len(words) > 0))
        pieces = PIECES.findall(parts[0].lower())
        for other, part in zip(parts[1::2], parts[2::2]):
            pieces.append(other)
            pieces += PIECES.findall(part.lower())
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self.known["\n"] = BORDER.tobytes()
        found = list(map(self.known.get, pieces))
        new = {piece for piece, ids in zip(pieces, found) if ids is None}
        if new:
            self.learn(new, new.intersection(parts[1::2]))
            found = [self.known[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
        ids = np.frombuffer(b"".join(found) + np.uint32(END_ID).tobytes(), np.uint32)
        border = np.flatnonzero(ids == BORDER)
        start = np.append(0, border + 1)
        return ids, start, np.append(border, len(ids)) - start

    def learn(self, new: set[str], others: set[str]) -> None:
        # The model knows bytes by characters of its own, which are the same for ASCII; other pieces are put first.
        pieces = sorted(new - others, key=str.isascii)
        lines = [" ".join(pieces[i:i + 50]) for i in range(0, len(pieces), 50)]
        encoded = self.of_pieces.encode_batch_fast(
            [line if line.isascii() else line.translate(self.accented) for line in lines], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        stops = (4 * np.flatnonzero(self.ends_piece[ids]) + 4).tolist()
        joined = ids.tobytes()
        self.known.update(zip(pieces, (joined[a:b] for a, b in zip([0, *stops], stops)), strict=True))
        others = list(others)
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((word, np.array(e.ids, np.uint32).tobytes()) for word, e in zip(others, encoded))


@lru_cache(maxsize=1)
def _token_ids(tokenizer_file: str) -> TokenIds:
    """One per Python worker, so that its tasks share the remembered pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenIds(tokenizer_file)


def _windows(tokenizer_file: str, window: int):
    def of_batches(batches):
        ids_of = _token_ids(tokenizer_file)
        for whole in batches:
            part = np.cumsum(pc.binary_length(whole.column(1)).to_numpy(), dtype=np.int64) // PART_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for batch in (whole.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                ids, stops = ids_of(batch.column(1))
                ids, sizes = ids.astype("<u4", copy=False), np.diff(stops, prepend=0)
                full, rests = [], []
                for stop, size in zip(stops.tolist(), sizes.tolist()):
                    cut = stop - size % window
                    full.append([zlib.crc32(ids[i:i + window]) for i in range(stop - size, cut, window)])
                    rests.append(ids[cut:stop].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(full, pa.list_(pa.int64())),
                     pa.array(rests, pa.binary())], ["doc_id", "tokens", "full", "rest"])
    return of_batches


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order, by a sort: for a few hundred numbers several times faster than ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def _document_frequencies(batches):
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for rest in batch.column(0):
            present = distinct(np.frombuffer(rest.as_py(), np.uint32))
            if len(present) and present[-1] >= len(counts):
                counts = np.pad(counts, (0, int(present[-1]) + 1 - len(counts)))
            counts[present] += 1
    token = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(counts[token])], ["token", "documents"])


def content_key(rest: np.ndarray, rank: np.ndarray, tie: int) -> int:
    """A 63-bit number that orders rests by their three tokens of lowest ``rank``, and then by ``tie``."""
    bits, key = len(rank).bit_length(), 0
    for place in [*distinct(rank[rest])[:3].tolist(), *[len(rank)] * 3][:3]:
        key = key << bits | place
    left = 63 - 3 * bits
    return key << left | tie % 2 ** left


def _with_shard(rank: np.ndarray, bounds: np.ndarray | None):
    """Adds each rest's shard, or without ``bounds`` gives the keys alone."""
    def of_batches(batches):
        for batch in batches:
            rests, ties = batch.column("rest"), batch.column("tie")
            keys = np.array([content_key(np.frombuffer(rest.as_py(), "<u4"), rank, tie.as_py())
                             for rest, tie in zip(rests, ties)], np.int64)
            if bounds is None:
                yield pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])
            else:
                shard = pa.array(np.searchsorted(bounds, keys, "right").astype(np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], shard], [*batch.schema.names[:-1], "shard"])
    return of_batches


def _sharded(tokens: DataFrame, total: int, rank: np.ndarray) -> DataFrame:
    """``tokens`` with a shard number: ranges of the content key that hold about SHARD_DOCUMENTS rows each."""
    shards = max(1, total // SHARD_DOCUMENTS)
    if shards == 1:
        return tokens.withColumn("shard", F.lit(0).cast("long"))
    # The tie spreads rows with the same tokens, such as copies, over several shards when one cannot hold them.
    tied = tokens.withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))
    share = min(1.0, min(SAMPLED_PER_SHARD * shards, MOST_SAMPLED) / total)
    sampled = tied if share == 1 else tied.sample(share, seed=0)
    keys = np.sort(sampled.select("rest", "tie").mapInArrow(_with_shard(rank, None), "key long").toPandas()["key"])
    bounds = keys[np.arange(1, shards) * len(keys) // shards]
    return tied.mapInArrow(_with_shard(rank, bounds),
                           "doc_id long, tokens long, full array<long>, rest binary, shard long")


class Index:
    """Inverted BM25 index of one shard's rests."""

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray):
        lengths = np.array([len(r) for r in rests], np.int64)
        document = np.repeat(np.arange(len(rests)), lengths)
        key, count = np.unique(np.concatenate(rests).astype(np.int64) * len(rests) + document, return_counts=True)
        token, self.document = np.divmod(key, len(rests))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = idf[token] * count * (K1 + 1) / (count + norm[self.document])
        self.start = np.searchsorted(token, np.arange(len(idf) + 1))
        self.rests = rests
        # Tokens that many rests hold have a row with a weight for every rest, which adds up faster than a list.
        holders = np.diff(self.start)
        self.row = np.where(holders * FREQUENT > len(rests), np.cumsum(holders * FREQUENT > len(rests)) - 1, -1)
        row = self.row[token]
        self.rows = np.zeros((self.row.max() + 1, len(rests)))
        self.rows[row[row >= 0], self.document[row >= 0]] = self.weight[row >= 0]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every rest for all distinct tokens of the seed."""
        query = distinct(self.rests[seed])
        row = self.row[query]
        total, query = self.rows[row[row >= 0]].sum(axis=0), query[row < 0]
        if not len(query):
            return total
        spans = [slice(a, b) for a, b in zip(self.start[query].tolist(), self.start[query + 1].tolist())]
        return total + np.bincount(np.concatenate([self.document[s] for s in spans]),
                                   np.concatenate([self.weight[s] for s in spans]), len(self.rests))


def fill_windows(rests: list[np.ndarray], idf: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (rest, start in it, length, sequence, offset) that use every id of non-empty rests once."""
    index = Index(rests, idf)
    pieces, at = [], np.zeros(len(rests), np.int64)
    unused = np.ones(len(rests), bool)
    seed, next_unused, sequence = None, 0, -1
    while True:
        if seed is None:
            while next_unused < len(rests) and not unused[next_unused]:
                next_unused += 1
            if next_unused == len(rests):
                return pieces
            seed = next_unused
        sequence, offset, ranked, document = sequence + 1, 0, None, seed
        while offset < window and document is not None:
            length = min(len(rests[document]) - at[document], window - offset)
            pieces.append((document, int(at[document]), int(length), sequence, offset))
            at[document] += length
            offset += length
            unused[document] = at[document] < len(rests[document])
            if offset < window:
                ranked = index.scores(seed) + 1 if ranked is None else ranked
                best = int(np.argmax(ranked * unused))
                document = best if unused[best] else None
        seed = document if document is not None and unused[document] else None


def packed(documents: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """All documents' pieces: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer_file`` must be readable on the executors.  Null and empty
    texts consist of the end token alone.  Rows that repeat a doc_id are
    packed as further documents.  An empty table gives no rows; other columns
    are ignored.
    """
    tokens = written(documents.select("doc_id", text_bytes())
                     .mapInArrow(_windows(tokenizer_file, window),
                                 "doc_id long, tokens long, full array<long>, rest binary"), "tokens")
    counted = (tokens.select("rest").mapInArrow(_document_frequencies, "token long, documents long")
               .groupBy("token").agg(F.sum("documents").alias("documents")).toPandas())
    total = tokens.count()
    frequency = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1)
    frequency[counted["token"].astype(int)] = counted["documents"]
    idf = np.log1p((total - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    # The rarest tokens tell most, but those of only a few rests cannot gather a shard and come last, all alike.
    rank = np.full(len(frequency), len(frequency))
    telling = np.flatnonzero(frequency >= SHARD_DOCUMENTS / 20)
    rank[telling[np.argsort(frequency[telling], kind="stable")]] = np.arange(len(telling))

    def of_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "tokens"], kind="stable").reset_index(drop=True)
        out, sequence = [], int(shard["shard"][0]) << 32
        doc_ids, sizes = shard["doc_id"].tolist(), shard["tokens"].tolist()
        for doc_id, size, full in zip(doc_ids, sizes, shard["full"]):
            for i, crc in enumerate(full):
                out.append((doc_id, i * window, window, crc, size, sequence, 0))
                sequence += 1
        with_rest = np.flatnonzero(shard["rest"].map(len) > 0).tolist()
        rests = [np.frombuffer(rest, "<u4") for rest in shard["rest"] if len(rest)]
        for rest, start, length, number, offset in fill_windows(rests, idf, window) if rests else ():
            doc_id, size = doc_ids[with_rest[rest]], sizes[with_rest[rest]]
            out.append((doc_id, size - len(rests[rest]) + start, length, zlib.crc32(rests[rest][start:start + length]),
                        size, sequence + number, offset))
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return _sharded(tokens, total, rank).groupBy("shard").applyInPandas(
        of_shard, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                  "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the word-level vocabulary."""
    return packed(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
