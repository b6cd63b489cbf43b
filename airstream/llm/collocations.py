"""Phrases whose words belong together, from exact counts kept as sorted streams.

Counting needs no table of phrases in memory:

1. Every word starts a window of up to four words that ends with its piece of
   text.  A task sorts the windows of a block of text and merges equal ones.
2. The windows of all blocks are dealt out in prefix order: each partition
   holds one range of the order, cut at windows seen in a small sample, so a
   frequent first word spreads over as many partitions as it fills.
3. In that order all windows with the same first words are neighbours, so one
   pass over the stream counts phrases of every length at once, by comparing
   each window with the one before.  A phrase that a cut runs through is
   counted in parts, which are added up afterwards.

Phrases below ``min_count`` end there; every part of a frequent phrase is
itself frequent, so nothing that is still needed goes.  The streams that are
left are merge-joined: in prefix order with the first parts and extensions to
the right, in suffix order with the remaining parts and extensions to the left.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.llm.tables import text_bytes
from airstream.session import written
from airstream.sources.tables import read_table

LONGEST = 4
BLOCK_WORDS = 2 ** 20
SLICE_BYTES = 2 ** 20
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 2000, 10000

# ASCII capitals become small letters, all marks that end a piece a full stop, tabs spaces.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


class _Numbers(dict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def _slices(text: bytes):
    """The text in slices of about a megabyte, cut at the ends of pieces."""
    text = text.translate(_LETTERS)
    start = 0
    while start < len(text):
        end = text.find(b".", start + SLICE_BYTES) + 1 or len(text)
        yield text[start:end]
        start = end


def _sorted_numbers(numbers: dict) -> tuple[list[bytes], np.ndarray]:
    """The words in byte order, and the place in that order of each number."""
    words = sorted(numbers)
    place = np.empty(len(words), np.int64)
    place[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))] = np.arange(len(words))
    return words, place


def _merged_windows(numbers: dict, languages: dict, texts: list, cuts: list) -> pa.RecordBatch:
    """The distinct windows of a block with their counts, and the partition that each belongs to.

    ``texts`` holds (language number, word numbers) with number 0 between pieces.
    """
    words, place = _sorted_numbers(numbers)
    names, language_place = _sorted_numbers(languages)
    # The full stop has no place among the words: 0 stands for "no word", and every word moves up by one.
    place = np.where(np.arange(len(place)) == 0, 0, place + 1)
    flow = np.concatenate([*[place[t] for _, t in texts], np.zeros(LONGEST, np.int64)])
    n = len(flow) - LONGEST
    columns = [flow[:n]]
    for k in range(1, LONGEST):
        columns.append(np.where(columns[-1] > 0, flow[k:n + k], 0))
    columns.insert(0, np.repeat(language_place[[lang for lang, _ in texts]], [len(t) for _, t in texts]))
    starts = np.flatnonzero(columns[1])
    columns = [c[starts] for c in columns]
    width = np.int64(len(words) + 1)
    keys = (columns[4], columns[2] * width + columns[3], columns[0] * width + columns[1])
    order = np.lexsort(keys)
    changes = np.zeros(len(order), bool)
    changes[:1] = True
    for key in keys:
        key = key[order]
        changes[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(changes)
    counts = np.diff(np.append(first, len(order)))
    columns = [c[order[first]] for c in columns]

    def window(i: int) -> tuple:
        return names[columns[0][i]], *[words[c[i] - 1] for c in columns[1:] if c[i]]

    ends = [bisect_left(range(len(first)), cut, key=window) for cut in cuts]
    part = np.repeat(np.arange(len(cuts) + 1), np.diff([0, *ends, len(first)]))
    spelled = [pa.array([name + b" " for name in names], pa.binary()).take(pa.array(columns[0]))]
    written_out = pa.array([b"", *[w + b" " for w in words]], pa.binary())
    spelled += [written_out.take(pa.array(c)) for c in columns[1:]]
    return pa.RecordBatch.from_arrays(
        [pc.binary_join_element_wise(*spelled, b""), pa.array(counts, pa.int64()), pa.array(part, pa.int32())], ["key", "n", "part"])


def windows(documents: DataFrame, cuts: list[tuple]) -> DataFrame:
    """Distinct windows per block of text: key (language in hex, then the words, each with a space after it), n, part."""
    def of_batches(batches):
        numbers, languages, texts, size = _Numbers({b".": 0}), _Numbers(), [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _slices(text.as_py()):
                    found = part.replace(b".", b" . ").split()
                    found.append(b".")
                    if size and size + len(found) > BLOCK_WORDS:
                        yield _merged_windows(numbers, languages, texts, cuts)
                        numbers, languages, texts, size = _Numbers({b".": 0}), _Numbers(), [], 0
                    texts.append((languages[lang], np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))))
                    size += len(found)
        if size:
            yield _merged_windows(numbers, languages, texts, cuts)

    lang = F.hex(F.coalesce(F.col("lang").cast("string"), F.lit("und"))).cast("binary").alias("lang")
    return documents.select(lang, text_bytes()).mapInArrow(of_batches, "key binary, n long, part int")


def _parts(key: bytes) -> tuple:
    return tuple(key.split(b" ")[:-1])


def range_cuts(documents: DataFrame, partitions: int) -> list[tuple]:
    """Windows that cut the prefix order into about equal ranges, from a sample of bounded size."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    sample = windows(documents.sample(share, 1) if share < 1 else documents, [])
    # Brought together in a few partitions first: each sends the driver its own first windows.
    few = sample.select("key").repartition(4, "key").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_WINDOWS)
    keys = sorted(_parts(bytes(r.key)) for r in few.collect())
    return sorted({keys[len(keys) * i // partitions] for i in range(1, partitions)}) if keys else []


def _phrase_ends(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Row k: where the first k words (after the language) of each key end, 0 where there are fewer."""
    spaces = np.flatnonzero(codes == 32) + 1
    first, last = np.searchsorted(spaces, start, "right"), np.searchsorted(spaces, stop, "right")
    spaces = np.append(spaces, np.zeros(LONGEST + 1, np.int64))
    return np.array([np.where(first + k < last, spaces[first + k] - start, 0) for k in range(LONGEST + 1)])


def _common_bytes(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """How many first bytes each key shares with the one before it (0 for the first)."""
    length = stop - start
    shared = np.append(0, np.minimum(length[1:], length[:-1]))
    ends = np.cumsum(shared)
    at = np.arange(ends[-1]) - np.repeat(ends - shared - start, shared)
    back = np.append(0, start[1:] - start[:-1])
    differ = np.flatnonzero(codes[at] != codes[at - np.repeat(back, shared)])
    rows = np.searchsorted(ends, differ, "right")
    rows, first = np.unique(rows, return_index=True)
    shared[rows] = differ[first] - (ends - shared)[rows]
    return shared


def _counted(min_count: int, cuts: list[tuple]):
    """Counts phrases in a sorted stream of windows; those that a cut runs through come in parts of any size."""
    split = sorted({b"".join(w + b" " for w in cut[:k]) for cut in cuts for k in range(1, len(cut) + 1)})

    def cut_runs(key, n: int) -> list[list[int]]:
        """Per number of words, the rows of a sorted batch where a phrase begins that a cut runs through."""
        rows = [[0] for _ in range(LONGEST + 1)]
        for phrase in split[bisect_left(split, key(0)):bisect_right(split, key(n - 1))]:
            at = bisect_left(range(n), phrase, key=key)
            if at < n and key(at).startswith(phrase):
                rows[phrase.count(b" ") - 1].append(at)
        return rows

    def of_batches(batches):
        last, carried = b"", [0] * (LONGEST + 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, n = batch.column(0), batch.column(1).to_numpy()
            ends = np.frombuffer(keys.buffers()[1], np.int32)[keys.offset:keys.offset + len(keys) + 1].astype(np.int64)
            text = last + keys.buffers()[2].to_pybytes()[ends[0]:ends[-1]]
            ends += len(last) - ends[0]
            if last:
                # The stream goes on from its last window, whose counts are carried over.
                ends, n = np.append(0, ends), np.append(0, n)
            start, stop = ends[:-1], ends[1:]
            codes = np.frombuffer(text, np.uint8)
            ends, common = _phrase_ends(codes, start, stop), _common_bytes(codes, start, stop)
            begun = cut_runs(lambda i: text[start[i]:stop[i]], len(start))
            found, counts = [], []
            for k, end in enumerate(ends):
                rows = np.flatnonzero(end)
                if not len(rows):
                    continue
                first = np.flatnonzero(end[rows] > common[rows])
                total = np.add.reduceat(n[rows], first)
                # Only where the carried window is long enough does the first run continue one.
                total[0] += carried[k] if rows[0] == 0 else 0
                carried[k] = 0
                rows = rows[first]
                if ends[k][-1]:
                    carried[k], total, rows = int(total[-1]), total[:-1], rows[:-1]
                keep = np.flatnonzero((total >= min_count) | np.isin(rows, begun[k]))
                found += [text[start[r]:start[r] + end[r]] for r in rows[keep].tolist()]
                counts += total[keep].tolist()
            last = text[start[-1]:]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(counts, pa.int64())], ["key", "n"])
        if last:
            parts = _parts(last)
            found = [b"".join(w + b" " for w in parts[:k + 1]) for k in range(len(parts))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(carried[:len(parts)], pa.int64())], ["key", "n"])
    return of_batches


def phrase_counts(documents: DataFrame, min_count: int = 30) -> DataFrame:
    """Exact counts of all phrases of up to four words that occur ``min_count`` times or more in a language.

    Columns: lang, words (array), n.  The row without words counts all words of
    the language.  ASCII capitals count as small letters; a phrase stays within
    a piece of text, which ends at ``. , ; : ! ?`` or a line end.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = range_cuts(documents, partitions)
    stream = windows(documents, cuts).repartitionById(len(cuts) + 1, "part").select("key", "n").sortWithinPartitions("key")
    counted = (stream.mapInArrow(_counted(min_count, cuts), "key binary, n long")
               .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    parts = F.split(F.col("key").cast("string"), " ")
    return counted.select(F.unhex(parts[0]).cast("string").alias("lang"),
                          F.slice(parts, 2, F.size(parts) - 2).alias("words"), "n")


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur mostly together.

    A phrase of k words that occurs a times is cut in two at each place; with l
    and r occurrences of the parts the cut scores floor(2000000 a / (l + r)),
    and the lowest score counts (ties: the earliest cut).  A phrase goes when
    some longer one that contains it occurs at least ``covered_percent`` % as often.

    Returns lang, rank, phrase, a, l, r, n, score.  A null language is ``und``,
    a null text empty; an empty table gives no rows; other columns are ignored.
    """
    counts = written(phrase_counts(documents, min_count), "phrase_counts")
    phrases = counts.where(F.size("words") > 0)
    longer = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    # Every longer phrase contains one with a single word more, which is no rarer: looking one word ahead is enough.
    first_words, last_words = F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1)
    right = longer.groupBy("lang", first_words.alias("words")).agg(F.max("a").alias("right"))
    left = longer.groupBy("lang", last_words.alias("words")).agg(F.max("a").alias("left"))
    open_ended = (longer.join(right.hint("merge"), ["lang", "words"], "left").join(left.hint("merge"), ["lang", "words"], "left")
                  .where(100 * F.greatest(F.coalesce("left", F.lit(0)), F.coalesce("right", F.lit(0))).cast("decimal(20,0)")
                         < covered_percent * F.col("a").cast("decimal(20,0)")))
    cut = (open_ended.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
           .withColumns({"head": F.slice("words", F.lit(1), F.col("k")),
                         "tail": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))}))
    heads = phrases.select("lang", F.col("words").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("words").alias("tail"), F.col("n").alias("r"))
    scored = (cut.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])
              .withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")))
    best = (scored.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The leaders of 64 parts of a language first, so that no task ranks all its phrases.
    spread = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leaders = (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", spread).orderBy(*order)))
               .where(F.col("rank") <= top))
    ranked = (leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
              .where(F.col("rank") <= top))
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations per language of all documents, among phrases that occur 30 times or more."""
    return collocations(read_table(spark, tables_dir, "documents"))
