import math

import numpy as np
import pytest

from hoopscope.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<double>, whitened string"


def _expected(vectors, components):
    """Whitening by NumPy's eigenvectors over the distinct grid points."""
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    cov = (fit - mean).T @ (fit - mean) / n
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    return n, deviation, (x - mean) @ axes / np.sqrt(values), values / np.trace(cov)


def _check(found, ids, vectors, components=4):
    n, deviation, whitened, explained = _expected(vectors, components)
    assert len(found) == len(ids) * components
    table = {(r.vec_id, r.component): r for r in found}
    for k in range(components):
        got = np.array([table[i, k + 1].whitened for i in ids])
        sign = np.sign(got @ whitened[:, k])
        assert np.allclose(got, sign * whitened[:, k], atol=1e-7)
        assert abs(table[ids[0], k + 1].explained - explained[k]) < 1e-9
    assert all(table[i, 1].n == n and table[i, 1].deviation == d for i, d in zip(ids, deviation))
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((60, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    vectors[50:] = vectors[:10]  # repeated vectors
    rows = [(i, list(map(float, v)), "old") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] + [0.0] * 5, [1.0, 2.0]]
    docs = spark.createDataFrame(rows + [(100 + i, v, None) for i, v in enumerate(odd)], SCHEMA)
    _check(whitening.whiten(docs).collect(), list(range(60)), vectors)
    assert whitening.whiten(docs.limit(0)).count() == 0
    assert whitening.whiten(docs.limit(1)).count() == 0
    # A single direction has one component, however many are asked for; ids may be null.
    line = spark.createDataFrame([(None, [1.0, 2.0, 0.0], ""), (None, [2.0, 4.0, 0.0], ""), (7, [4.0, 8.0, 0.0], "")], SCHEMA)
    found = whitening.whiten(line).collect()
    assert len(found) == 3 and {r.component for r in found} == {1} and abs(found[0].explained - 1) < 1e-12


def test_equal_variances_and_large_numbers(spark):
    # The corners of a square: both components have the same variance.
    corners = [(i, [float(a), float(b), 0.0], "") for i, (a, b) in enumerate([(9e6, 0), (-9e6, 0), (0, 9e6), (0, -9e6)])]
    found = whitening.whiten(spark.createDataFrame(corners, SCHEMA)).collect()
    assert len(found) == 8 and found[0].identity_error < 1e-9 and all(abs(r.explained - 0.5) < 1e-12 for r in found)
    points = np.array([sorted((r.component, r.whitened) for r in found if r.vec_id == i) for i in range(4)])[:, :, 1]
    assert np.allclose((points ** 2).sum(axis=1), 2) and {int(r.deviation) for r in found} == {(4 * 9 * 10 ** 6 * 256) ** 2}


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(4)
    half = rng.integers(-50, 50, (7, 5))
    matrix = (half @ half.T).astype(object)  # rank 5 of 7
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found[:2] == [0, 0] and found[-1] == 1 and found[-2] == -np.trace(matrix)
    assert np.allclose(np.array(found, float), np.poly(matrix.astype(float))[::-1], rtol=1e-8, atol=1e-8 * abs(found[2]))
    roots = whitening.largest_roots(found, 9)
    assert len(roots) == 5
    assert np.allclose(np.array(roots, float), np.sort(np.linalg.eigvalsh(matrix.astype(float)))[::-1][:5])


@pytest.mark.parametrize("name", ["small", "odd"])
def test_stored_vectors(spark, name, request):
    folder = request.getfixturevalue(name)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    rows = list({r.vec_id: r for r in rows}.values())
    found = queries.whitened_vectors(spark, folder).distinct().collect()
    _check(found, [r.vec_id for r in rows], [r.embedding for r in rows])
