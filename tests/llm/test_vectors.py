"""Whitening and near-duplicate embeddings against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cirrus.llm.vector_dedup import near_duplicate_vectors
from cirrus.llm.whitening import whiten

TABLE = "vec_id long, embedding array<float>, ball string"


def test_whitening_equals_a_local_one(spark):
    random = np.random.default_rng(3)
    vectors = np.floor(random.normal(size=(200, 6)) @ random.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 300, axis=0)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2])], "id long, vector array<long>")
    got = whiten(table, 4).toPandas()
    different = np.unique(vectors, axis=0)
    n, sums = len(different), different.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    expected = (vectors - sums / n) @ (axes / np.sqrt(variances))[:, ::-1][:, :4]
    whitened = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert whitened.shape == (500, 4)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8)
    first = got[got.component == 1].sort_values("id")
    assert first.deviation.tolist() == ((n * vectors - sums) ** 2).sum(axis=1).tolist()
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert np.allclose(first.explained, variances[-1] / variances.sum())


@pytest.mark.parametrize("rows", [[], [(1, [5, 5]), (2, [5, 5])], [(1, [])]])
def test_whitening_needs_variance(spark, rows):
    assert whiten(spark.createDataFrame(rows, "id long, vector array<long>")).collect() == []


def test_axes_without_variance_are_left_out(spark):
    table = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(5)], "id long, vector array<long>")
    assert {row.component for row in whiten(table).collect()} == {1}


def plain_groups(vectors, min_cosine):
    """Links per vector and the smallest index of its component."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= min_cosine
    least = np.arange(len(vectors))
    while True:
        spread = np.where(linked, least, len(vectors)).min(axis=1)
        if (spread == least).all():
            return linked.sum(axis=1) - 1, least
        least = spread


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 24))
    # A tight group, groups with links near the limit, copies, and single vectors.
    parts = [centres, np.repeat(centres[:1], 150, axis=0) + random.normal(size=(150, 24)) * 0.1,
             np.repeat(centres[1:9], 12, axis=0) + random.normal(size=(96, 24)) * 0.19, np.repeat(centres[3:4], 9, axis=0)]
    vectors = np.concatenate(parts).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(vectors)], TABLE)
    got = near_duplicate_vectors(table).toPandas().sort_values("vec_id")
    links, least = plain_groups(vectors.astype(np.float64), 0.95)
    assert got.n_links.sum() >= 0.98 * links.sum()
    assert (got.n_links <= links).all()  # nothing below the limit is linked
    assert (got.component_id == least).mean() >= 0.98
    assert (got.kept == (got.component_id == got.vec_id)).all()


def test_odd_vectors_are_linked_with_nothing(spark):
    nan, one = float("nan"), [1.0, 0.0]
    rows = [(1, None), (2, []), (3, [0.0, -0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, one), (7, [2.0, 0.0]), (8, [1.0, 0.0, 0.0]),
            (9, [1.0, -0.0]), (None, one), (9, [0.0, 1.0])]
    table = spark.createDataFrame([(*row, "x") for row in rows], TABLE)
    got = sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str)
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 8, 9)]
    assert got == sorted([*alone, (6, 3, 6, True), (7, 3, 6, False), (9, 3, 6, False), (None, 3, 6, False)], key=str)
    assert near_duplicate_vectors(table.limit(0)).collect() == []
