"""Whitening on small made-up vectors, against numpy in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from lakeops.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"  # n: a clashing name


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA).repartition(3)


def check(spark, vectors, usable, number):
    rows = whitening.whiten(frame(spark, vectors), components=5).collect()
    x = np.floor(np.array([v for _, v in usable]) * 64)
    apart = x - x.mean(axis=0)
    want = np.sort(np.linalg.eigvalsh(apart.T @ apart / len(x)))[::-1]
    assert len(rows) == number * len(usable)
    if not number:
        return
    got = np.zeros((len(usable), number))
    for place, (i, _) in enumerate(usable):
        own = [r for r in rows if r.vec_id == i]
        exact = sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[place], x.sum(axis=0), strict=True))
        assert {(r.n, int(r.deviation)) for r in own} == {(len(x), exact)}
        for r in own:
            got[place, r.component - 1] = r.whitened
            assert abs(r.explained - want[r.component - 1] / want.sum()) < 1e-9 and r.identity_error < 1e-9
    assert np.allclose(got.T @ got / len(x), np.eye(number), atol=1e-9)
    directions = np.linalg.lstsq(apart, got * np.sqrt(want[:number]), rcond=None)[0]
    assert np.allclose(apart.T @ apart / len(x) @ directions, directions * want[:number], atol=1e-6 * want[0])


def test_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(1)
    good = [(i, (rng.standard_normal(12) * [9, *[1] * 11] + 3).tolist()) for i in range(60)]
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12]
    check(spark, good + [(100 + i, v) for i, v in enumerate(odd)], good, 5)


@pytest.mark.parametrize("number", [0, 2, 3])
def test_equal_and_missing_directions(spark, number):
    base = [[0.0] * 4 for _ in range(2 * max(number, 1))]
    for k in range(number):  # equal variance in each of some dimensions
        base[2 * k][k], base[2 * k + 1][k] = 1.0, -1.0
    vectors = list(enumerate(base))
    check(spark, vectors, vectors, number)


def test_no_vectors(spark):
    assert whitening.whiten(frame(spark, [(1, None)])).count() == 0


def test_products_and_polynomial_are_exact(spark):
    x = np.random.default_rng(2).integers(-(1 << 45), 1 << 45, (40, 5))
    exact = whitening.exact_products(x)
    assert (exact == x.astype(object).T @ x.astype(object)).all()
    coefficients = whitening.characteristic_polynomial(spark, exact)

    def determinant(m):  # fraction-free elimination
        m, last = m.copy(), 1
        for k in range(len(m) - 1):
            m[k + 1 :, k + 1 :] = (m[k + 1 :, k + 1 :] * m[k, k] - np.outer(m[k + 1 :, k], m[k, k + 1 :])) // last
            last = m[k, k]
        return m[-1, -1]

    for at in (0, 1, -7):
        assert sum(c * at ** (5 - k) for k, c in enumerate(coefficients)) == determinant(np.eye(5, dtype=int).astype(object) * at - exact)
