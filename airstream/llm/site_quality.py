"""Document quality from the text's own evidence and the record of its site.

A classifier over text-shape statistics gives each document a chance of being
good.  Sites are judged by empirical Bayes at two levels: a host's mean chance
is shrunk toward the corpus mean, and that of a path (a section of the host)
toward its host's, the more the fewer documents it has.  How strongly is
estimated from how much groups differ beyond chance.  A document is compared
with the others of its site, never with itself, and the site's odds relative
to the corpus are added to its own.

The classifier is fitted on a bounded sample of labelled documents; site
statistics cover all documents and are grouped sums, so no site is too large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.tables import text_bytes
from airstream.llm.toxicity import held_out
from airstream.llm.words import Words
from airstream.session import written
from airstream.sources.tables import read_table

SAMPLE = 20_000
KEPT_SCORE = 0.3
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\n", ".,;:", "!?", "|", "#*$%&<>=+~^@\\/", "-_'\"()[]{}")
GROUP_OF = np.zeros(256, np.uint8)
for _number, _characters in enumerate(GROUPS, 1):
    GROUP_OF[list(_characters.encode())] = _number
SHAPES = len(GROUPS) + 5


def text_shape(text: bytes) -> np.ndarray:
    """Statistics of a text: shares of character groups (as square roots), word lengths, repetition and length."""
    words = Words(text)
    counts = np.bincount(GROUP_OF[words.codes], minlength=len(GROUPS) + 1)
    hashes, n = words.hashes(), max(len(words.start), 1)
    return np.concatenate([
        np.sqrt(counts / max(len(text), 1)),
        [np.log1p(len(text)), (words.stop - words.start).sum() / n, np.sqrt(np.count_nonzero(hashes[1:] == hashes[:-1]) / n),
         np.log(max(len(np.unique(hashes)), 1) / n)]])


def text_shapes(documents: DataFrame) -> DataFrame:
    def of_batches(batches):
        for batch in batches:
            shapes = [text_shape(text).tolist() for text in batch.column(-1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shapes, pa.list_(pa.float64()))],
                                             ["doc_id", "host", "path", "shape"])

    return documents.select("doc_id", "host", "path", text_bytes()).mapInArrow(
        of_batches, "doc_id long, host string, path string, shape array<double>")


def fitted_classifier(shapes: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps: coefficients of the shape, then the intercept."""
    centre, scale = (shapes.mean(axis=0), shapes.std(axis=0) + 1e-6) if len(shapes) else (np.zeros(SHAPES), np.ones(SHAPES))
    x = np.column_stack([(shapes - centre) / scale, np.ones(len(shapes))])
    weights, ridge = np.zeros(SHAPES + 1), np.diag([1.0] * SHAPES + [1e-3])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - good) + ridge @ weights
        weights -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + ridge, slope)
    return np.append(weights[:-1] / scale, weights[-1] - (weights[:-1] * centre / scale).sum())


def _prior_strength(groups: DataFrame, mean: Column) -> Column:
    """How many documents the prior of a group counts for, from the spread of group means around ``mean``."""
    within = F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n")) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    around = F.sum(F.col("n") * (F.col("total") / F.col("n") - mean) ** 2)
    between = (around - F.count(F.lit(1)) * within) / F.greatest(F.sum("n"), F.lit(1))
    return F.least(F.greatest(within / F.greatest(between, F.lit(1e-9)), F.lit(1.0)), F.lit(1e6))


def with_site_evidence(chances: DataFrame) -> DataFrame:
    """``chances`` (doc_id, host, path, chance) with ``site``, the posterior mean of the other documents of its
    site, and ``score``, the document's chance given its own text and its site.  Null hosts and paths are groups."""
    measures = [F.count(F.lit(1)).alias("n"), F.sum("chance").alias("total"), F.sum(F.col("chance") ** 2).alias("squares")]
    paths = written(chances.groupBy("host", "path").agg(*measures), "paths")
    hosts = written(paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]), "hosts")
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    if whole is None:
        return chances.withColumns({"site": F.lit(None).cast("double"), "score": F.col("chance")})
    strong = hosts.agg(_prior_strength(hosts, F.lit(whole))).first()[0]
    named = hosts.select(F.col("host").alias("of_host"), F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    both = paths.join(named, F.equal_null("host", "of_host"))
    finer = both.agg(_prior_strength(both, F.col("host_total") / F.col("host_n"))).first()[0]
    sites = both.select("of_host", F.col("path").alias("of_path"), "host_n", "host_total", F.col("n").alias("path_n"),
                        F.col("total").alias("path_total"))
    of_host = (F.lit(strong * whole) + F.col("host_total") - F.col("chance")) / (strong + F.col("host_n") - 1)
    of_path = (F.lit(finer) * of_host + F.col("path_total") - F.col("chance")) / (finer + F.col("path_n") - 1)

    def odds(chance: Column) -> Column:
        inside = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(inside / (1 - inside))

    return (chances.join(sites, F.equal_null("host", "of_host") & F.equal_null("path", "of_path"))
            .withColumn("site", of_path)
            .withColumn("score", 1 / (1 + F.exp(-odds(F.col("chance")) - odds(F.col("site")) + odds(F.lit(whole)))))
            .select(*chances.columns, "site", "score"))


def judged(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Every document (doc_id, host, path, text) with chance, site, score and kept.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is ignored); at most
    ``sample`` of them are used, chosen by a hash of doc_id.  Null and empty
    texts are judged as texts without words.  Repeated rows count each.
    Without labels all texts have the same chance.  An empty table gives no rows.
    """
    shapes = written(text_shapes(documents), "text_shapes")
    chosen = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = shapes.join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id").select("shape", "quality").toPandas()
    weights = fitted_classifier(np.array(known["shape"].tolist()).reshape(-1, SHAPES), known["quality"].to_numpy(float))
    sum_of = sum((F.col("shape")[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    chances = shapes.select("doc_id", "host", "path", (1 / (1 + F.exp(-sum_of))).alias("chance"))
    return with_site_evidence(chances).withColumn("kept", F.col("score") >= KEPT_SCORE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; its source is the host, and the source's part in its language the path.

    Labels of held-out documents are unused.
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return judged(documents, labels).withColumn("held_out", held_out())
