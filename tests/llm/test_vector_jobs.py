"""Whitening and hard negatives against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import hard_negatives, whitening
from meterline.llm.vectors import fixed_point

SCHEMA = "vec_id long, embedding array<double>, label int, whitened string, i int, anchor string"


def table(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame([(k, v, l, "w", 1, "a") for k, (v, l) in enumerate(zip(vectors, labels))], SCHEMA).repartition(3)


def odd_vectors() -> list:
    """Made-up vectors that cannot be used: null, empty, incomplete, not finite, and of another length."""
    return [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [1.0] * 11 + [float("-inf")], [1.0, 2.0]]


@pytest.mark.parametrize(("size", "k"), [(12, 3), (40, 4), (5, 8)])
def test_whitened_components_equal_an_eigendecomposition(spark, size, k):
    rng = np.random.default_rng(size)
    good = (rng.normal(size=(300, size)) * np.linspace(3, 1, size) @ rng.normal(size=(size, size)) + 50).tolist()
    vectors = [*good, *good[:40], *[good[0]] * 60, *odd_vectors()]  # copies must not count in the fit
    rows = table(spark, vectors).withColumn("embedding", fixed_point("embedding", 64))
    got = whitening.whitened_components(rows, k).toPandas()
    x = np.floor(np.array(vectors[:400]) * 64).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = ((x * n - sums) / n @ axes / np.sqrt(values))[:, :k]
    mine = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(mine.index) == list(range(400)) and list(mine.columns) == list(range(1, min(k, size) + 1))
    signs = np.sign((mine.to_numpy() * want).sum(axis=0))
    np.testing.assert_allclose(mine.to_numpy() * signs, want, atol=1e-9)
    one = got.drop_duplicates("component").sort_values("component")
    np.testing.assert_allclose(one.explained, values[:k] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {n}
    assert got.drop_duplicates("vec_id").set_index("vec_id").deviation.sort_index().tolist() == ((x * n - sums) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, vectors):
    assert whitening.whitened_components(table(spark, vectors)).count() == 0


def test_directions_without_variance_are_no_components(spark):
    vectors = [[float(k), 2.0 * k, 7.0, float(k % 3)] for k in range(50)]
    assert whitening.whitened_components(table(spark, vectors)).agg(F.max("component")).first()[0] == 2


def mined(x, labels, every, positives, negatives, window):
    """What an exhaustive search finds."""
    rows, ids = [], np.arange(len(x))
    for a in range(0, len(x), every):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        other = order[labels[order] != labels[a]]
        for p in order[(labels[order] == labels[a]) & (order != a)][:positives]:
            fit = other[(window[0] * scores[p] <= 100 * scores[other]) & (100 * scores[other] <= window[1] * scores[p])]
            rows += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fit[:negatives], 1)]
    return {tuple(map(int, row)) for row in rows}


@pytest.mark.parametrize("blocks", [(32_768, 1024, 4096), (150, 7, 60)])
def test_hard_negatives_equal_an_exhaustive_search(spark, monkeypatch, blocks):
    for name, value in zip(("CANDIDATES", "ANCHORS", "_TREE"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12)) * 3
    near = centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 12)) * rng.choice([0.05, 0.5, 2], (500, 1))
    x = np.vstack([near, near[:60], np.repeat(near[:1], 80, axis=0), np.zeros((2, 12))])
    labels = rng.integers(0, 4, len(x))
    labels[-5:] = 9  # fewer rows than positives
    vectors = [*x.tolist(), *odd_vectors(), x[0].tolist()]
    rows = table(spark, vectors, [*labels.tolist(), *[1] * len(odd_vectors()), None]).withColumn("embedding", fixed_point("embedding", 16))
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") % 9 == 0, 4, 3, (50, 95)).collect()
    want = mined(np.floor(x * 16).astype(np.int64), labels, 9, 4, 3, (50, 95))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_bounds_pass_over_far_groups():
    """Rows of groups that cannot hold a hit are never multiplied."""
    rng = np.random.default_rng(2)
    x = np.vstack([np.eye(8)[g] * 1000 + rng.integers(-20, 20, (500, 8)) for g in range(8)]).astype(np.float64)
    tree = hard_negatives.CoverTree(np.arange(len(x)), np.zeros(len(x), int), x)
    assert len(tree.root.points) < 100 and len(tree.root.children) >= 8
    for node in tree.root.children[1:]:  # only the first group can be opened
        node.points = None
    best, = tree.searches(0, 0, x[0], True, 5, [(-np.inf, np.inf)])
    scores = x @ x[0]
    assert [i for _, i in best] == [i for i in np.lexsort((np.arange(len(x)), -scores)) if i][:5]


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives.hard_negatives(table(spark, []), F.col("vec_id") == 0).count() == 0
    rows = table(spark, [[1.0, 2.0]] * 5).withColumn("embedding", fixed_point("embedding", 1))
    assert hard_negatives.hard_negatives(rows, F.col("vec_id") > 99).count() == 0
