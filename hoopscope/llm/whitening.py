"""Whitening embeddings with components from an exactly computed characteristic polynomial."""

from __future__ import annotations

import math
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hoopscope.llm.storage import stored

GRID = 256            # steps per unit to which numbers are rounded down
_FINE = 64            # binary digits after the point of isolated roots
_DIGITS = 90          # decimal digits carried while components are computed
_TOGETHER = 16        # primes reduced in one go


def grid_points(embedding: Column) -> Column:
    """Numbers as whole grid steps; null where the array is null or empty or a number is null or not finite."""
    numbers = embedding.cast("array<double>")
    sound = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size(numbers) > 0)
    return F.when(sound, F.transform(numbers, lambda c: F.floor(c * GRID)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without rounding: in floating point while every sum stays below 2**53, else in integers of any size."""
    most = int(np.abs(rows).max(initial=1))
    step = 2 ** 53 // most ** 2
    if step < 1:
        rows = rows.astype(object)
        return rows.T @ rows
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for at in range(0, len(rows), step):
        part = rows[at:at + step].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def scatter_matrix(points: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number and sums of the points of ``size`` numbers, and ``n * sum(x x') - sum(x) sum(x)'``, all as exact integers."""
    def add(batches):
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            if len(batch):
                total += exact_products(np.column_stack([np.ones(len(batch), np.int64), _matrix(batch.column(0))]))
        places = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i * (size + 1) + j for i, j in places], pa.int32()),
             pa.array([Decimal(int(total[p])) for p in places], pa.decimal128(38, 0))], ["place", "total"])

    sums = np.zeros((size + 1, size + 1), object)
    for place, total in points.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total")).collect():
        i, j = divmod(place, size + 1)
        sums[i, j] = sums[j, i] = int(total)
    n, first = sums[0, 0], sums[0, 1:]
    return n, list(first), n * sums[1:, 1:] - np.outer(first, first)


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit`` (at most 2**31)."""
    def is_prime(n: int) -> bool:  # these bases decide every number below 3,215,031,751
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):
            x = pow(base, odd, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, n = [], limit - 1 - limit % 2
    while len(found) < count:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def _inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverse of each value modulo its prime; 0 for 0."""
    result, power, left = np.ones_like(values), values.copy(), primes - 2
    while left.any():
        result = np.where(left & 1, result * power % primes, result)
        power, left = power * power % primes, left >> 1
    return result


def characteristic_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant term first.

    For all primes at once the matrix is brought to Hessenberg form by
    similarity steps; the polynomials of its leading blocks then follow from
    each other.
    """
    size, every = len(matrix), np.arange(len(primes))
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    p1, p2 = primes[:, None], primes[:, None, None]
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        for view in (h, h.transpose(0, 2, 1)):
            row, other = view[:, m].copy(), view[every, pivot].copy()
            view[every, pivot], view[:, m] = row, other
        factor = h[:, m + 1:, m - 1] * _inverses(h[:, m, m - 1], primes)[:, None] % p1
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m, None] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p2).sum(axis=2)) % p1
    blocks = [np.zeros((len(primes), size + 1), np.int64)]
    blocks[0][:, 0] = 1
    for k in range(size):
        new = np.roll(blocks[k], 1, axis=1) - h[:, k, k, None] * blocks[k] % p1
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            new -= (below * h[:, i, k] % primes)[:, None] * blocks[i] % p1
        blocks.append(new % p1)
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients, constant term first, of a symmetric matrix without negative eigenvalues.

    The polynomial is computed modulo as many primes as its largest possible
    coefficient needs, the primes dealt over tasks, and put together by the
    Chinese remainder theorem.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    bound = 2 * max(math.comb(size, k) * (trace ** k // size ** k + 1) for k in range(size + 1)) + 1
    primes = primes_below(2 ** 31, bound.bit_length() // 30 + 1)

    def reduce(batches):
        for batch in batches:
            for at in range(0, len(batch), _TOGETHER):
                some = batch.column(0).to_numpy()[at:at + _TOGETHER]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(characteristic_residues(matrix, some)))],
                                                 ["prime", "residues"])

    rows = (spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(-(-len(primes) // _TOGETHER))
            .mapInArrow(reduce, "prime bigint, residues array<bigint>").collect())
    product = math.prod(primes)
    weights = [product // r["prime"] * pow(product // r["prime"], -1, r["prime"]) for r in rows]
    found = [sum(w * r["residues"][k] for w, r in zip(weights, rows)) % product for k in range(size + 1)]
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``place``: the sign changes after moving it to zero."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += place * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest positive roots, repeated ones included, each to within 2**-64."""
    degree = len(polynomial) - 1
    fine = [c << _FINE * (degree - k) for k, c in enumerate(polynomial)]
    top = max(-polynomial[-2], 0) + 1 << _FINE  # no root exceeds the sum of all
    found = []
    for n in range(1, min(count, roots_above(fine, 0)) + 1):
        low, high = 0, top
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(fine, middle) >= n else (low, middle)
        found.append(Fraction(2 * low + 1, 2 << _FINE))
        top = high
    return found


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors for ``roots``: inverse iteration towards the null space of ``matrix - root``, in long decimals.

    Equal roots share a null space; each vector is kept at right angles to
    those before it.  The largest entry of each is positive.
    """
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = _DIGITS
        whole = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(size, size)
        tiny = Decimal(10) ** (-_DIGITS // 2)
        for n, root in enumerate(roots):
            rows = whole - np.diag([Decimal(root.numerator) / Decimal(root.denominator)] * size) * np.identity(size, int)
            order, factors = [], []
            for k in range(size):
                pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
                rows[[k, pivot]] = rows[[pivot, k]]
                rows[k, k] = rows[k, k] or tiny
                factors.append(rows[k + 1:, k] / rows[k, k])
                rows[k + 1:, k:] -= np.outer(factors[k], rows[k, k:])
                order.append(pivot)
            vector = np.array([Decimal(int(v)) for v in np.random.default_rng(n).integers(1, 1000, size)], object)
            for _ in range(3):
                for k in range(size):
                    vector[[k, order[k]]] = vector[[order[k], k]]
                    vector[k + 1:] -= factors[k] * vector[k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - rows[k, k + 1:] @ vector[k + 1:]) / rows[k, k] if k < size - 1 else vector[k] / rows[k, k]
                for before in found:
                    vector = vector - (vector @ before) * before
                vector = vector / (vector @ vector).sqrt()
            found.append(vector * (1 if max(vector, key=abs) > 0 else -1))
    return np.array(found, float).reshape(len(roots), size)


def whiten(vectors: DataFrame, components: int = 4, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Coordinates of every vector on the leading principal components, scaled to unit variance.

    Numbers are rounded down to a grid of 1/256.  Means and covariances are
    those of the distinct grid points, so repeated vectors weigh no more than
    others.  One row per vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (distinct points), ``deviation``
    (squared distance from the mean, times ``n`` squared, in grid steps),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened points' covariance is from the
    identity, the same in all rows).

    Vectors that are null or empty or hold null or non-finite numbers are
    left out, and so are those of another length than most distinct ones
    have.  Components without variance are left out: equal vectors, or a
    single one, give no rows.  Ids are passed on, null and repeated ones
    included; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), grid_points(F.col(embedding)).alias("x")).where("x is not null")
    points = stored(rows.select("x").distinct(), "grid-points")
    lengths = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = vectors.schema[vec_id].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double")
    nothing = spark.createDataFrame([], schema + ", identity_error double")
    if lengths is None:
        return nothing
    size = lengths["size"]
    points, rows = points.where(F.size("x") == size), rows.where(F.size("x") == size)
    n, sums, scatter = scatter_matrix(points, size)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if np.trace(scatter) else []
    if not roots:
        return nothing
    trace = int(np.trace(scatter))
    shares = [float(root / trace) for root in roots]
    # The scatter is n squared times the covariance.
    axes = null_vectors(scatter, roots) * np.array([n / math.sqrt(root) for root in roots])[:, None]
    longest = max(map(abs, sums))

    def centred(column: pa.Array) -> np.ndarray:
        """``n * x - sum(x)`` for each vector, exactly."""
        x = _matrix(column)
        small = (int(np.abs(x).max(initial=0)) * n + longest) ** 2 * size < 2 ** 63
        return (x if small else x.astype(object)) * n - np.array(sums, np.int64 if small else object)

    def spread(batches):
        total = np.zeros((len(roots) + 1, len(roots) + 1))
        for batch in batches:
            if len(batch):
                w = np.column_stack([np.ones(len(batch)), centred(batch.column(0)).astype(float) / n @ axes.T])
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    moments = np.zeros((len(roots) + 1) ** 2)
    for place, total in points.mapInArrow(spread, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect():
        moments[place] = total / n
    moments = moments.reshape(len(roots) + 1, -1)
    error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.identity(len(roots))).max())

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            exact = centred(batch.column(1))
            far = (exact ** 2).sum(axis=1)
            far = (pa.array([Decimal(int(v)) for v in far], pa.decimal128(38, 0)) if far.dtype == object
                   else pa.array(far).cast(pa.decimal128(38, 0)))
            each = pa.array(np.repeat(np.arange(len(batch)), len(roots)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, len(roots) + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(each), n)), far.take(each), pa.array((exact.astype(float) / n @ axes.T).ravel()),
                 pa.array(np.tile(shares, len(batch)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.select("vec_id", "x").mapInArrow(place, schema).withColumn("identity_error", F.lit(error))
