"""Whitening embeddings with exactly known principal components.

Vectors are rounded to integers, so their scatter matrix is known without error. Its
characteristic polynomial is found exactly: modulo many primes by Hessenberg reduction, then
joined by the Chinese remainder theorem. All its roots are real, so sign changes of its
coefficients count how many lie above a point, which isolates every eigenvalue to any precision;
inverse iteration in fixed-point integers gives the components. Primes and components are dealt
to tasks; only sums of the size of the scatter matrix come to the driver.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNITS, SHIFT = 64, 1_000_000
# Components beyond this many units cannot be summed exactly; vectors that hold one are left out.
LARGEST_UNITS = 1 << 40
# Binary digits after the point of eigenvalues and of the fixed-point elimination.
PRECISION = 192
_LIMB, _BLOCK_ROWS = 20, 1 << 13


def _units(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Vectors as integers; the shift, which changes no difference between vectors, is left away."""
    vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(vectors * UNITS).astype(np.int64).reshape(-1, size)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of an integer matrix as Python integers, through products that doubles hold exactly."""
    limbs, half = [], 1 << (_LIMB - 1)
    while x.any():
        low = ((x + half) & ((1 << _LIMB) - 1)) - half
        limbs.append(low.astype(np.float64))
        x = (x - low) >> _LIMB
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for a, left in enumerate(limbs):
        for b, right in enumerate(limbs):
            total += (left.T @ right).astype(np.int64).astype(object) << (_LIMB * (a + b))
    return total


def _sums(size: int):
    """Count, sums and products of a task's vectors as (i, j, value); the count is at (-1, -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            x = np.column_stack([_units(batch, size), np.ones(batch.num_rows, dtype=np.int64)])
            for at in range(0, len(x), _BLOCK_ROWS):
                total += exact_products(x[at : at + _BLOCK_ROWS])
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j]])], ["i", "j", "value"])

    return run


def scatter_matrix(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums, and their covariance times the squared number, all exact."""
    found = vectors.mapInArrow(_sums(size), "i long, j long, value string").groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    total = np.zeros((size + 1, size + 1), dtype=object)
    for i, j, value in found.toLocalIterator():
        total[i, j] = total[j, i] = int(value)
    n, sums = total[size, size], total[size, :size]
    return n, sums, n * total[:size, :size] - np.outer(sums, sums)


def primes_below(top: int) -> Iterator[int]:
    """Primes under ``top``, from the largest on."""
    small = np.arange(3, math.isqrt(top) + 1, 2)
    for n in range(top - 1 - top % 2, 2, -2):
        if (n % small[small < n] != 0).all():
            yield n


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2^31, the highest power first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        rows = np.flatnonzero(h[k + 1 :, k]) + k + 1
        if not len(rows):
            continue
        swap = [rows[0], k + 1]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), dtype=np.int64)  # row k: that of the leading k x k part, the constant first
    found[0, 0], chain = 1, np.zeros(0, dtype=np.int64)
    for k in range(d):
        if k:
            chain = np.append(chain, 1) * h[k, k - 1] % p
        weights = np.append(chain * h[:k, k] % p, h[k, k])
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % p).sum(axis=0)) % p
    return [int(c) for c in found[d, ::-1]]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients for a matrix without negative eigenvalues, the highest power first."""
    d = len(matrix)
    # The eigenvalues' elementary symmetric sums are greatest when all are equal.
    bits = d * math.log2(1 + int(np.trace(matrix)) // d + 1) + 2
    primes = [*islice(primes_below(1 << 31), math.ceil(bits / 30.9))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("p").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(p), pa.array([polynomial_modulo(matrix, x) for x in p])], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism * 2)
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    coefficients, modulus = [0] * (d + 1), 1
    for p, residues in dealt.mapInArrow(run, "p long, c array<long>").toLocalIterator():
        step = pow(modulus, -1, p)
        coefficients = [c + modulus * ((r - c) * step % p) for c, r in zip(coefficients, residues, strict=True)]
        modulus *= p
    return [c - modulus if c > modulus // 2 else c for c in coefficients]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots, each as often as it occurs, are greater than ``point``, if all roots are real."""
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def isolate_root(coefficients: list[int], rank: int) -> tuple[int, int, int]:
    """The ``rank``-th largest root, its place among equal ones and their number, as far as PRECISION tells.

    The root comes as an integer, times 2^PRECISION and rounded down.
    """
    scaled = [c << (PRECISION * k) for k, c in enumerate(coefficients)]

    def value_sign(x: int) -> bool:
        value = 0
        for c in scaled:
            value = value * x + c
        return value > 0

    low, high = -1, 1 << ((-coefficients[1]).bit_length() + PRECISION)  # the trace bounds every root
    above_low, above_high = len(coefficients) - 1, 0
    while high - low > 1:
        middle = (low + high) // 2
        if above_low - above_high == 1:  # a single root: the sign of the polynomial tells its side
            above = above_high + (value_sign(middle) != (above_high % 2 == 0))
        else:
            above = roots_above(scaled, middle)
        if above >= rank:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return high, rank - above_high - 1, above_low - above_high


def null_space(matrix: np.ndarray, root: int, number: int) -> list[np.ndarray]:
    """``number`` orthogonal integer vectors that ``matrix`` stretches by ``root`` / 2^PRECISION."""
    d = len(matrix)
    m = matrix * (1 << PRECISION)
    m[np.diag_indices(d)] -= root
    order, factors = np.arange(d), []
    for k in range(d):
        best = k + max(range(d - k), key=lambda i: abs(m[k + i, k]))
        m[[k, best]], order[[k, best]] = m[[best, k]], order[[best, k]]
        m[k, k] = m[k, k] or 1
        times = (m[k + 1 :, k] << PRECISION) // m[k, k]
        m[k + 1 :, k:] -= (times[:, None] * m[k, k:]) >> PRECISION
        factors.append((best, times))
    rng, found = random.Random(d), []
    for _ in range(number):
        v = np.array([rng.randrange(-1 << 30, 1 << 30) for _ in range(d)], dtype=object) << PRECISION
        for _ in range(3):
            for k, (best, times) in enumerate(factors):
                v[[k, best]] = v[[best, k]]
                v[k + 1 :] -= (times * v[k]) >> PRECISION
            for k in range(d - 1, -1, -1):
                v[k] = ((v[k] - ((m[k, k + 1 :] * v[k + 1 :]).sum() >> PRECISION if k < d - 1 else 0)) << PRECISION) // m[k, k]
            for u in found:
                v = v - (u * (u @ v)) // (u @ u)
            v = (v << (2 * PRECISION)) // max(map(abs, v))
        found.append(v)
    return found


def principal_components(spark: SparkSession, matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, from the largest on, at most ``number``, and their unit eigenvectors as rows."""
    coefficients = characteristic_polynomial(spark, matrix)
    positive = max((k for k, c in enumerate(coefficients) if c), default=0)  # zero roots leave trailing zeros

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank in batch.column("id").to_pylist():
                root, place, equal = isolate_root(coefficients, rank)
                v = null_space(matrix, root, equal)[place]
                length = math.isqrt(int(v @ v))
                unit = [x / length for x in v]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rank]), pa.array([root / (1 << PRECISION)]), pa.array([unit], pa.list_(pa.float64()))], ["rank", "value", "vector"]
                )

    number = min(number, positive)
    ranks = spark.range(1, number + 1, 1, max(number, 1))
    rows = sorted(ranks.mapInArrow(run, "rank long, value double, vector array<double>").collect())  # ``number`` rows
    return np.array([r.value for r in rows]), np.array([r.vector for r in rows]).reshape(number, len(matrix))


def _whitened(x: np.ndarray, n: int, sums: np.ndarray, values: np.ndarray, components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n times each vector's distance from the mean, by dimension, and its whitened coordinates."""
    exact = x if n * (int(np.abs(x).max(initial=0)) + 1) < 1 << 62 and max(map(abs, sums)) < 1 << 62 else x.astype(object)
    apart = exact * n - (sums.astype(np.int64) if exact is x else sums)
    return apart, apart.astype(np.float64) @ components.T / np.sqrt(values)


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Each entry c of a vector becomes floor(64 c) + 1,000,000. Over all ``n`` such vectors, components
    are the unit eigenvectors of their covariance, numbered from 1 by falling eigenvalue.
    ``whitened`` is the vector's coordinate along one, with mean 0 and variance 1;
    ``deviation`` the squared distance from the mean, times n squared and exact;
    ``explained`` the component's share of the variance. ``identity_error`` tells how far the
    covariance of all whitened coordinates is from the identity, at its worst entry.

    Vectors that are NULL or empty, or hold NULL, non-finite or huge entries (see
    LARGEST_UNITS), are left out; so are those whose length is not the most common one, of equally
    common ones the greatest. Directions without variance have no rows, so equal vectors give an
    empty result, as does an empty table. Repeated rows and ids are vectors of their own;
    further columns are ignored.
    """
    spark = embeddings.sparkSession
    vector: Column = embeddings[vector_column]
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST_UNITS // UNITS)) & (F.size(vector) > 0)
    vectors = embeddings.where(usable).select(embeddings[id_column].cast("long").alias("vec_id"), vector.alias("vector"))
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["size"]
    vectors = vectors.where(F.size("vector") == size)
    n, sums, scatter = scatter_matrix(vectors.select("vector"), size)
    values, directions = principal_components(spark, scatter, components)
    number = len(values)
    if not number:
        return spark.createDataFrame([], schema)

    def covariances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((number + 1, number + 1))
        for batch in batches:
            z = _whitened(_units(batch, size), n, sums, values, directions)[1]
            z = np.column_stack([z, np.ones(len(z))])
            total += z.T @ z
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], ["i", "j", "value"])

    found = np.zeros((number + 1, number + 1))
    for i, j, value in vectors.mapInArrow(covariances, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).toLocalIterator():
        found[i, j] = value / n
    mean = found[number, :number]
    error = float(np.abs(found[:number, :number] - np.outer(mean, mean) - np.eye(number)).max())
    explained = values / float(np.trace(scatter))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, z = _whitened(_units(batch, size), n, sums, values, directions)
            safe = apart.dtype != object and int(np.abs(apart).max(initial=0)) ** 2 * size < 1 << 63
            squares = ((apart if safe else apart.astype(object)) ** 2).sum(axis=1)
            rows = batch.num_rows
            deviation = pa.array([str(s) for s in squares]).cast(pa.decimal128(38, 0))
            repeated = np.repeat(np.arange(rows), number)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(repeated)), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * number, n, dtype=np.int64)), deviation.take(pa.array(repeated)), pa.array(z.ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * number, error)),
            ], [part.split()[0] for part in schema.split(", ")])

    return vectors.mapInArrow(project, schema)
