"""Quality rules from text statistics: fixed limits, then robust multivariate outliers.

Statistics are computed inside the JVM from each whole text.  For documents
that pass the fixed limits, transformed statistics form a vector, and each
language and source gets a minimum-covariance-determinant estimate: the mean
and covariance of the most concentrated three quarters of its vectors.  From a
start at medians, each step keeps the vectors nearest to the last estimate and
estimates anew, which never raises the determinant.  Documents far away by
Mahalanobis distance are rejected.

Groups with too few documents to estimate a covariance are pooled: sparse
sources with the other sparse ones of their language, then over languages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.session import written
from airstream.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WHITE = r"[\x20\x09-\x0D]+"
FEATURES = ("length", "word_length", "symbols", "repeated_lines", "repeated_words")
# A statistic that is constant in most texts (no symbols at all) would otherwise have no spread.
LEAST_DEVIATION = {"length": 0.3, "word_length": 0.1, "symbols": 0.5, "repeated_lines": 0.15, "repeated_words": 0.15}
CORE_SHARE = 0.75
STEPS = 4
POOL_DOCUMENTS = 50
# For a chi-squared variable with five degrees of freedom: its median, and what one in ten million exceeds.
MEDIAN_SQUARE = 4.351
LIMIT_SQUARE = 41.0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice."""
    def positions(windows: Column) -> Column:
        twice = F.filter(windows, lambda x, i: (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + 2)))))

    def counted(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(ordered, positions))

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bound(F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), counted)


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and ``s``: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Lines that hold a word, as hashes of the exact line.
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    words = F.array_remove(F.split(text, WHITE), "")
    of_words = bound(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                                               _repeated_words(w).alias("n_repeat_words")))
    of_lines = bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                               (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    return documents.select("doc_id", "lang", "source", of_words.alias("w"), of_lines.alias("l"),
                            symbols.cast("long").alias("n_symbols"))


def _vectors(statistics: DataFrame) -> DataFrame:
    words = F.col("n_words")
    return statistics.where("not base_failed").select(
        "doc_id", "lang", "source", F.log(words).alias("length"), F.log(F.col("word_chars") / words).alias("word_length"),
        F.log1p(100 * F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")).alias("repeated_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeated_words"))


def _pooled(vectors: DataFrame) -> DataFrame:
    """The vectors with ``pool``, the group whose estimate judges them."""
    counted = (vectors.groupBy(F.col("lang").alias("l"), F.col("source").alias("s")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("sparse", F.sum(F.when(F.col("n") < POOL_DOCUMENTS, F.col("n"))).over(Window.partitionBy("l"))))
    pools = counted.select("l", "s", F.when(F.col("n") >= POOL_DOCUMENTS, F.xxhash64(F.lit("source"), "l", "s"))
                           .when(F.col("sparse") >= POOL_DOCUMENTS, F.xxhash64(F.lit("language"), "l"))
                           .otherwise(F.xxhash64(F.lit("all"))).alias("pool"))
    return (vectors.join(pools, F.equal_null("lang", F.col("l")) & F.equal_null("source", F.col("s")))
            .select("doc_id", "pool", *FEATURES))


def _factored(estimate: DataFrame) -> DataFrame:
    """Means m_i and the Cholesky factor f_i_j of each pool's covariance c_i_j."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)), F.lit(0.0))
            estimate = estimate.withColumn(f"f_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"f_{j}_{j}"))
    return estimate.select("pool", *[c for c in estimate.columns if c[:2] in ("m_", "f_")])


def _distances(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """The vectors with ``square``, the squared Mahalanobis distance to their pool's estimate."""
    joined = vectors.join(estimate, "pool")
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"f_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"f_{i}_{i}"))
    square = sum((F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return joined.select("doc_id", "pool", *FEATURES, square.alias("square"))


def _widened(i: int, variance: Column) -> Column:
    return variance + F.lit(LEAST_DEVIATION[FEATURES[i]] ** 2)


def concentrated_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each pool: means and Cholesky factor."""
    size = range(len(FEATURES))
    start = (vectors.groupBy("pool").agg(*[F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q_{i}")
                                           for i, name in enumerate(FEATURES)])
             .select("pool", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in size],
                     *[(_widened(i, F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2)) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
                       for i in size for j in range(i + 1)]))
    estimate = written(_factored(start), "estimates")
    for _ in range(STEPS):
        far = _distances(vectors, estimate)
        core = written(far.groupBy("pool").agg(F.percentile_approx("square", CORE_SHARE, 1000).alias("limit")), "limits")
        nearest = far.join(core, "pool").where("square <= limit")
        moments = nearest.groupBy("pool").agg(
            *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(FEATURES)],
            *[(_widened(i, F.var_pop(FEATURES[i])) if i == j else F.covar_pop(FEATURES[i], FEATURES[j])).alias(f"c_{i}_{j}")
              for i in size for j in range(i + 1)])
        estimate = written(_factored(moments), "estimates")
    return estimate


def judged(documents: DataFrame) -> DataFrame:
    """Every document's statistics with ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space.  Null and empty texts
    have no words and fail the fixed limits.  A null language or source is a
    group like any other.  Rows that repeat a doc_id are judged each by its
    own text, but are kept only if all of them are.  An empty table gives no
    rows; further columns are ignored.
    """
    counted = text_statistics(documents)
    statistics = written(counted.select(
        "doc_id", "lang", "source", F.col("w.n_words").cast("long").alias("n_words"), F.col("w.word_chars").cast("long").alias("word_chars"),
        "n_symbols", F.col("l.n_lines").cast("long").alias("n_lines"), F.col("l.n_dup_lines").cast("long").alias("n_dup_lines"),
        F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "statistics")
    vectors = written(_pooled(_vectors(statistics)), "vectors")
    far = _distances(vectors, concentrated_estimates(vectors))
    # The core is narrower than the whole; its scale is set so that the median distance is what it is for a normal law.
    scale = written(far.groupBy("pool").agg(
        F.greatest(F.percentile_approx("square", 0.5, 1000) / MEDIAN_SQUARE, F.lit(1.0)).alias("scale")), "scales")
    rejected = (far.join(scale, "pool").where(F.col("square") > LIMIT_SQUARE * F.col("scale"))
                .select("doc_id").distinct().withColumn("outlier", F.lit(True)))
    return (statistics.join(rejected, "doc_id", "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("outlier").isNull()).drop("outlier"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judged(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
