"""Whitening against numpy's eigenvalues and exact whole-number sums in Python."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from gesso.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, white int, n string"


def table(spark, vectors):
    rows = [(i, v if v is None else [c if c is None else float(c) for c in v], i, "x")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def symmetric(rng, values):
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5], [7, 7, 7, 2, 2, 1], [3, 3 - 1e-9, 3 - 2e-9, 1, 1e-5, 0], [1e-7] * 5, [2.0],
    [0, 0, 0], list(np.geomspace(1, 1e-6, 40))])
def test_slices_find_every_leading_eigenvalue(values):
    matrix = symmetric(np.random.default_rng(1), np.array(values, float))
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 32)
    positive = [x for x in values if x > 0][:32]
    assert np.allclose(found, positive, rtol=1e-9, atol=1e-14 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13 * max(1, max(values)))


def test_counts_of_eigenvalues_below_a_shift():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 30):
        a = rng.standard_normal((size, size))
        a += a.T
        np.fill_diagonal(a, 0)  # needs pivots in pairs
        exact = np.linalg.eigvalsh(a)
        for shift in [0.0, *rng.uniform(-5, 5, 5)]:
            if np.abs(exact - shift).min() > 1e-9:
                assert whitening.below(a, shift) == (exact < shift).sum()


def test_equals_plain_python(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((60, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    good += good[:5]  # repeated rows count each
    bad = [None, [], [1.0, None, 0, 0, 0, 0], [math.nan] * 6, [math.inf, 0, 0, 0, 0, 0]]
    found = whitening.whitened_components(table(spark, good + bad).repartition(4), components=4).collect()
    assert {(r.vec_id, r.component) for r in found} == {(i, k) for i in range(65) for k in range(1, 5)}

    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in good]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums, strict=True)] for v in x])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    for r in found:
        assert (r.n, r.deviation) == (n, sum((n * c - s) ** 2 for c, s in
                                             zip(x[r.vec_id], sums, strict=True)))
        assert r.exact_deviation == r.deviation and r.identity_error < 1e-9
        e, u = values[-r.component], vectors[:, -r.component]
        assert math.isclose(r.explained, e / values.sum(), rel_tol=1e-9)
        assert math.isclose(abs(r.whitened), abs(centred[r.vec_id] @ u) / math.sqrt(e), abs_tol=1e-8)


def test_large_entries_stay_exact(spark):
    vectors = [[2.0 ** 40, 1.0], [-(2.0 ** 40), 2.0], [2.0 ** 39, 3.0]]
    found = whitening.whitened_components(table(spark, vectors)).collect()
    x = [[int(64 * c) for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x, strict=True)]
    for r in found:
        assert r.exact_deviation == sum((3 * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        assert r.deviation is None


def test_nothing_to_whiten(spark):
    for vectors in ([], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 4):
        found = whitening.whitened_components(table(spark, vectors))
        assert found.count() == 0
        assert found.columns[:2] == ["vec_id", "component"]
    for parts in (1, 2):
        with pytest.raises(Exception, match="different lengths"):
            whitening.whitened_components(table(spark, [[1.0], [1.0, 2.0]]).repartition(parts, "vec_id"))
