"""All pairs of vectors within a cosine, compared in tiles along principal components.

1. Vectors are scaled to length one; equal ones are compared once and weighed
   by their number.
2. They are turned to the principal axes of the whole table, so that the first
   coordinates hold most of every product, and cut into groups of
   ``GROUP_ROWS`` along the first one.  Vectors of length one whose first
   coordinates differ by more than sqrt(2 - 2 * cosine) cannot be close, so
   groups that far apart never meet.  Every other pair of groups is one task.
3. A task compares tiles of both groups.  One matrix product gives, for every
   pair, the product over the leading coordinates plus the largest that the
   rest could add (the product of the lengths of the remaining parts).  Pairs
   that cannot reach the cosine end there; the others take in further
   coordinates until they fail or are complete.  Results within rounding of
   the limit are settled with the vectors as stored.

A task returns a row per vector, with the number of its links and a label it
shares with the vectors linked to it, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstream.llm.components import components
from airstream.session import written
from airstream.sources.tables import read_table

GROUP_ROWS = 16384
GROUP_VALUES = 2 ** 23
TILE_ROWS = 1024
ROUNDING = 1e-9


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components, one of which at least is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A batch of equally long lists without nulls as a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; very large and very small components neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def principal_axes(vectors: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal axes (columns) by falling mean square of the coordinate, and these mean squares.

    The products of all rows are summed on the executors; only dims x dims sums arrive here.
    """
    upper = np.triu_indices(dims)
    cell = np.arange(len(upper[0]), dtype=np.int32)

    def sums(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = unit(matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[upper])], ["cell", "total"])

    summed = vectors.select("vector").mapInArrow(sums, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    moments = np.zeros((dims, dims))
    for r in summed.collect():
        moments[upper[0][r.cell], upper[1][r.cell]] = moments[upper[1][r.cell], upper[0][r.cell]] = r.total
    squares, axes = np.linalg.eigh(moments)
    return axes[:, ::-1], np.maximum(squares[::-1], 0) / max(squares.sum(), 1e-300)


def stops(shares: np.ndarray, cosine: float) -> list[int]:
    """After how many coordinates pairs are judged: first when two thirds of the limit are left, then every eighth."""
    left = 1 - np.cumsum(shares)
    first = min(len(shares), int(np.argmax(left <= cosine * 2 / 3)) + 1) if (left <= cosine * 2 / 3).any() else len(shares)
    step = max(4, len(shares) // 8)
    return [*range(first, len(shares), step), len(shares)]


def close_pairs(a: np.ndarray, b: np.ndarray, at: list[int], cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a and b (turned to the axes) whose product reaches the cosine, up to rounding, and the products."""
    def rest(rows: np.ndarray, k: int) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", rows[:, k:], rows[:, k:]))

    limit = cosine - ROUNDING
    k = at[0]
    # The lengths of the remaining parts ride along as one more coordinate.
    bound = np.column_stack([a[:, :k], rest(a, k)]) @ np.column_stack([b[:, :k], rest(b, k)]).T
    i, j = np.nonzero(bound >= limit)
    if len(i) > bound.size // 16:
        product = a @ b.T
        i, j = np.nonzero(product >= limit)
        return i, j, product[i, j]
    product = np.einsum("ij,ij->i", a[i, :k], b[j, :k])
    for low, high in zip(at, at[1:]):
        product = product + np.einsum("ij,ij->i", a[i, low:high], b[j, low:high])
        alive = product + rest(a, high)[i] * rest(b, high)[j] >= limit
        i, j, product = i[alive], j[alive], product[alive]
    return i, j, product


def _labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of n rows is connected to by the links (i, j)."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], least)
        np.minimum.at(new, label[j], least)
        new = np.minimum(new, new[new])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compared(axes: np.ndarray, at: list[int], cosine: float):
    """Compares the two groups of a task; rows of one group alone are compared with each other."""
    def of_pair(table: pa.Table) -> pa.Table:
        order = np.argsort(table["own"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        stored = matrix(table["vector"].combine_chunks())
        lengths = unit(stored)
        rows = lengths @ axes
        n, split = len(rows), int(np.count_nonzero(table["own"].to_numpy() == table["own"][0].as_py()))
        copies = table["copies"].to_numpy()
        links, ends = np.zeros(n, np.int64), []
        one_group = table["low"][0] == table["high"][0]
        for top in range(0, split, TILE_ROWS):
            high = min(top + TILE_ROWS, split)
            for left in range(top if one_group else split, n, TILE_ROWS):
                right = min(left + TILE_ROWS, n)
                i, j, product = close_pairs(rows[top:high], rows[left:right], at, cosine)
                i, j = i + top, j + left
                near = np.flatnonzero(np.abs(product - cosine) <= ROUNDING)
                sure = product >= cosine
                sure[near] = [math.fsum(lengths[p] * lengths[q]) >= cosine for p, q in zip(i[near], j[near])]
                if left == top:
                    sure &= i < j
                i, j = i[sure], j[sure]
                links += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
                if len(i):
                    label = _labels(n, i, j)
                    linked = np.flatnonzero(label != np.arange(n))
                    ends.append(np.stack([linked, label[linked]]))
        label = _labels(n, *np.concatenate(ends, axis=1)) if ends else np.arange(n)
        found = np.flatnonzero(links)
        ids = table["first"].to_numpy()
        return pa.table([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[label[found]])], ["first", "links", "label"])
    return of_pair


def _with_fields(df: DataFrame, **types: str) -> StructType:
    """The frame's schema with more fields at its end."""
    return StructType([*df.schema, *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in types.items()))])


def groups(vectors: DataFrame, axis: np.ndarray, cosine: float, rows: int) -> DataFrame:
    """Every vector once per task that needs it: its group ``own``, and the two groups (low, high) of the task.

    A value shared by so many vectors that it fills several groups is spread over them.
    """
    def first_coordinate(batches):
        for batch in batches:
            value = unit(matrix(batch.column(2))) @ axis
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, "value"])

    turned = vectors.mapInArrow(first_coordinate, _with_fields(vectors, value="double"))
    number = -(-vectors.count() // rows)
    cuts = turned.agg(F.percentile_approx("value", [i / number for i in range(1, number)], 100 * number)).first()[0] if number > 1 else []
    cuts = np.array(cuts or [], float)
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + ROUNDING
    low, high = np.append(-np.inf, cuts), np.append(cuts, np.inf)
    last = np.searchsorted(low, high + reach, "right") - 1
    first = np.searchsorted(high, low - reach, "left")

    def dealt(batches):
        for batch in batches:
            value = batch.column(3).to_numpy()
            a, b = np.searchsorted(cuts, value, "left"), np.searchsorted(cuts, value, "right")
            own = a + batch.column(0).to_numpy() % (b - a + 1)
            partners = last[own] - first[own] + 1
            row = np.repeat(np.arange(len(own)), partners)
            other = np.arange(len(row)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(first[own], partners)
            own = own[row]
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(row)) for c in batch.columns[:3]],
                 *[pa.array(x.astype(np.int32)) for x in (own, np.minimum(own, other), np.maximum(own, other))]],
                [*batch.schema.names[:3], "own", "low", "high"])

    return turned.mapInArrow(dealt, _with_fields(vectors, own="int", low="int", high="int"))


def close_vectors(table: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding",
                  group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every vector with n_links, the other vectors within the cosine, and component_id, the smallest id reachable by links.

    Vectors link with nothing, and are their own component, when they are null
    or zero, hold a null, NaN or infinite component, have no id, or are not as
    long as most others.  Equal vectors and repeated rows give a row each, all
    counted; different vectors under one id share their links.  An empty table
    gives no rows; other columns are ignored.
    """
    vector = F.col(vector_column)
    table = table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    valid = F.col("vec_id").isNotNull() & usable(F.col("vector"))
    sizes = table.where(valid).groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if sizes is None:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    known = table.withColumn("code", F.when(valid & (F.size("vector") == sizes.dims),
                                            F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    classes = written(known.where("code is not null").groupBy("code")
                      .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors")
    chosen = classes.select("first", "copies", "vector")
    axes, shares = principal_axes(chosen, sizes.dims)
    dealt = groups(chosen, axes[:, 0], cosine, max(1, min(group_rows, GROUP_VALUES // sizes.dims)))
    found = written(dealt.groupBy("low", "high").applyInArrow(_compared(axes, stops(shares, cosine), cosine),
                                                              "first long, links long, label long"), "vector_links")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    linked = components(found.where("first <> label").select(F.col("first").alias("a"), F.col("label").alias("b")))
    of_class = (classes.select("code", "first", "copies").join(links, "first", "left").join(linked.withColumnRenamed("node", "first"), "first", "left")
                .select("code", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("label", "first").alias("component_id")))
    return (known.select("vec_id", "code").join(of_class, "code", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return close_vectors(read_table(spark, tables_dir, "embeddings"))
