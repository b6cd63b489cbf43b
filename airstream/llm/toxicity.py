"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is toxic if any of its sentences is.
Each sentence gets a probability from a linear model over hashed words and
word parts; a document's is their noisy-or, 1 - product(1 - p).  Training
compares only the documents' probabilities with their labels, yet the gradient
falls on the sentences that explain them, so the model also tells which
sentences offend.

Long texts offer many words that stand in one toxic document by chance and
explain its label as well as an insult does.  So a word counts in proportion to
its evidence: how far the number of toxic documents that hold it exceeds what
its frequency lets expect.

The model is fitted on a bounded sample (``SAMPLE`` documents of each label,
weighted to the true shares) in one task; every document is scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.tables import text_bytes
from airstream.llm.words import Words, mixed
from airstream.sources.tables import read_table

SAMPLE = 3000
TOXIC_SCORE = 0.7
OFFENDING_SCORE = 0.5
TABLE_BITS = 18
PARTS = (5, 7)
EPOCHS = 120
RATE = 1.0
DECAY = 0.3
START = -8.0
LEAST_EVIDENCE = 2.0  # standard deviations beyond chance

ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))


def sentence_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features (a row per word), each word's sentence number, and the sentences' end offsets.

    A word's features are itself and its beginnings of PARTS bytes, with ASCII letters lower-cased.
    """
    words = Words(text.lower())
    ends = np.append(np.flatnonzero(ENDS_SENTENCE[words.codes]) + 1, len(words.codes))
    hashes = [words.hashes(), *[words.hashes(words.start, np.minimum(words.stop, words.start + part)) + np.uint64(part << 32)
                                for part in PARTS]]
    features = np.stack([(mixed(h) >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for h in hashes], axis=1)
    return features, np.searchsorted(ends, words.start, side="right"), ends


def fitted_weights(texts: list[bytes], toxic: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights per hashed feature and, last, the bias, by adaptive gradient descent on the noisy-or likelihood."""
    features, sentence, document = [], [], []
    for text in texts:
        found, number, _ = sentence_words(text)
        present, of_word = np.unique(number, return_inverse=True)
        features.append(found)
        sentence.append(of_word + len(document))
        document += [len(features) - 1] * len(present)
    size = 2 ** TABLE_BITS + 1
    weights = np.zeros(size)
    weights[-1] = START
    if not document:
        return weights.astype(np.float32)
    flat, document = np.concatenate(features).ravel(), np.array(document)
    sentence = np.repeat(np.concatenate(sentence), features[0].shape[1])
    evidence = _evidence(np.unique(flat.astype(np.int64) * len(texts) + document[sentence]), toxic, size)
    known = evidence[flat] > 0
    flat, sentence = flat[known], sentence[known]
    squares = np.zeros(size)
    for _ in range(EPOCHS):
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, (weights * evidence)[flat], len(document)) + weights[-1], -30, 30)))
        clean = np.bincount(document, -np.log1p(-chance), len(texts))  # minus the log-chance that no sentence is toxic
        pull = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0) * importance
        slope = pull[document] * chance
        gradient = np.bincount(flat, slope[sentence], size) * evidence + DECAY * weights
        gradient[-1] = slope.sum()
        squares += gradient ** 2
        weights -= RATE * gradient / (np.sqrt(squares) + 1)
    return (weights * evidence).astype(np.float32)


def _evidence(held: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """How much each feature counts: 0 where toxic documents do not hold it more often than chance explains; 1 for the bias.

    ``held`` has feature * documents + document for every feature that a document holds.
    """
    feature, document = np.divmod(held, len(toxic))
    expected = np.bincount(feature, minlength=size) * toxic.mean()
    beyond = (np.bincount(feature, toxic[document], size) - expected) / np.sqrt(expected + 1)
    evidence = np.where(beyond >= LEAST_EVIDENCE, beyond / LEAST_EVIDENCE, 0.0)
    evidence[-1] = 1.0
    return evidence


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """The model's weights, from the labelled documents (``labels``: doc_id, toxic 0 or 1; null labels are ignored).

    At most ``sample`` documents of each label are used, chosen by a hash of doc_id.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        toxic = rows["toxic"].to_numpy() == 1
        importance = np.where(toxic, 1.0, counts.get(0, 0) / max((~toxic).sum(), 1) / (counts.get(1, 1) / max(toxic.sum(), 1)))
        return pd.DataFrame({"weights": [fitted_weights(rows["text"].tolist(), toxic, importance).tobytes()]})

    # The sample's size is bounded, so its ids may be sent to every task and its rows may meet in one.
    model = (documents.select("doc_id", text_bytes()).join(F.broadcast(chosen), "doc_id")
             .groupBy().applyInPandas(train, "weights binary").first())
    return np.frombuffer(model["weights"], np.float32) if model else fitted_weights([], np.empty(0), np.empty(0))


def scored(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences as byte ranges with their own scores.

    Texts without words, null or empty ones among them, score 0.
    """
    def of_batches(batches):
        for batch in batches:
            scores, offending = [], []
            for text in batch.column(1).to_pylist():
                features, sentence, ends = sentence_words(text)
                present, of_word = np.unique(sentence, return_inverse=True)
                logit = np.bincount(of_word, weights[features].sum(axis=1), len(present)) + weights[-1]
                scores.append(float(-np.expm1(-np.logaddexp(0, logit).sum())))
                each = 1 / (1 + np.exp(-logit))
                offending.append([{"start": int(ends[s - 1]) if s else 0, "stop": int(ends[s]), "score": float(p)}
                                  for s, p in zip(present, each) if p >= OFFENDING_SCORE])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, spans)], ["doc_id", "score", "offending"])

    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
    return documents.select("doc_id", text_bytes()).mapInArrow(
        of_batches, "doc_id long, score double, offending array<struct<start: long, stop: long, score: double>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below TOXIC_SCORE, columns unchanged; those without a doc_id all stay."""
    toxic = scored(documents, fit(documents, labels.where(~held_out()))).where(F.col("score") >= TOXIC_SCORE)
    return documents.join(toxic.select("doc_id").distinct(), "doc_id", "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document, with its offending sentences; labels of held-out documents are unused."""
    documents = read_table(spark, tables_dir, "documents")
    weights = fit(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return scored(documents, weights).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending")
