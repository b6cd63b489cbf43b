"""Close pairs and whitening of vectors against plain numpy; all vectors are made up."""

import math

import numpy as np
import pytest

from airstream.llm import close_vectors as C
from airstream.llm import whitening as W

COLUMNS = "vec_id long, embedding array<float>, label int, first string, copies int"


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x", 2) for i, v in vectors.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def links_of(vectors, cosine):
    """n_links and component_id by comparing every vector with every other."""
    usable = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()
              if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v) and len(v) == 16}
    ids = sorted(usable)
    rows = np.array([usable[i] / math.sqrt(usable[i] @ usable[i]) for i in ids])
    close = rows @ rows.T >= cosine
    links, component = dict.fromkeys(vectors, 0), {i: i for i in vectors}
    for n, i in enumerate(ids):
        links[i] = int(close[n].sum()) - 1
    for n, i in enumerate(ids):
        if component[i] == i:
            todo = [n]
            while todo:
                for m in np.flatnonzero(close[todo.pop()]):
                    if ids[m] != i and component[ids[m]] == ids[m]:
                        component[ids[m]] = i
                        todo.append(m)
    return {i: (links[i], component[i]) for i in vectors}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * np.linspace(2, 0.3, 16)
    rows = [centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.1, 0.3, 1]) for _ in range(900)]
    rows += [centres[0] * 3] * 40 + [centres[1] + rng.normal(size=16) * 0.01 for _ in range(300)]
    odd = [None, [0] * 16, [1] * 15 + [None], [1] * 15 + [math.nan], [math.inf] + [1] * 15, [], [1, 2], [-0.0] * 15 + [1], [0.0] * 15 + [1]]
    return dict(enumerate([*rows, *odd]))


@pytest.mark.parametrize("group_rows", [150, 16384])
def test_links_equal_a_full_comparison(spark, vectors, monkeypatch, group_rows):
    monkeypatch.setattr(C, "TILE_ROWS", 64)
    got = {r.vec_id: (r.n_links, r.component_id) for r in C.close_vectors(frame(spark, vectors), 0.9, group_rows=group_rows).collect()}
    assert got == links_of(vectors, 0.9)


def test_a_common_first_coordinate_is_spread_over_groups(spark):
    rng = np.random.default_rng(5)
    turns = rng.uniform(0, 2 * np.pi, 400)
    vectors = {i: [3, math.cos(t), math.sin(t), *[0] * 13] for i, t in enumerate(turns)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in C.close_vectors(frame(spark, vectors), 0.99, group_rows=50).collect()}
    assert got == links_of(vectors, 0.99)


def test_no_usable_vector_links(spark):
    assert C.close_vectors(frame(spark, {1: [1.0]}).where("false")).collect() == []
    assert [tuple(r) for r in C.close_vectors(frame(spark, {1: None, })).collect()] == [(1, 0, 1, True)]


def test_eigenpairs_match_a_dense_solution():
    rng = np.random.default_rng(1)
    passes = []
    for dims, values in ((6, [5, 4, 3, 2, 1, 0]), (300, np.linspace(1, 3, 300) ** 6), (64, [1] * 64), (300, [2] * 5 + [1] * 295)):
        axes = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        a = axes * np.array(values, float) @ axes.T
        product = lambda block: passes.append(1) or a @ block
        found, vectors = W.leading_eigenpairs(product, dims, 20)
        best = np.sort(values)[::-1][:20]
        assert np.allclose(found, best, rtol=0, atol=1e-13 * best[0])
        assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * best[0]
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert len(passes) < 400


def test_whitened_vectors_match_numpy(spark, vectors):
    wanted = {i: v for i, v in vectors.items() if v is not None and None not in v and len(v) == 16 and np.isfinite(v).all()}
    x = np.floor(64 * np.array([*wanted.values()], np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, apart = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    values, axes = values[::-1], axes[:, ::-1]
    rows = {r.vec_id: r for r in W.whitened(frame(spark, vectors), 8).collect()}
    assert sorted(rows) == sorted(wanted)
    signs = None
    for k, i in enumerate(wanted):
        r = rows[i]
        along = apart[k] @ axes[:, :8] / np.sqrt(values[:8])
        signs = np.sign(along * r.whitened) if signs is None else signs
        assert np.allclose(r.whitened, along * signs, atol=1e-9)
        assert (r.n, r.deviation) == (n, sum((n * a - b) ** 2 for a, b in zip(x[k].tolist(), x.sum(0).tolist())))
        assert np.allclose(r.explained, values[:8] / values.sum(), rtol=1e-9) and r.identity_error < 1e-10


def test_whitening_of_few_and_of_huge_vectors(spark):
    assert W.whitened(frame(spark, {1: None, 2: [math.nan] * 16})).collect() == []
    same = W.whitened(frame(spark, {1: [1.0, 2.0], 2: [1.0, 2.0]})).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(2, 0, [])] * 2
    # Components whose squares, or which themselves, do not fit a long.
    huge = {r.vec_id: r for r in W.whitened(frame(spark, {1: [3e7, 0], 2: [0, 1e30], 3: [1, 1]})).collect()}
    assert huge[2].deviation is None and len(huge) == 3 and all(np.isfinite(r.whitened).all() for r in huge.values())
