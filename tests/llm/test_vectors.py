import numpy as np
import pytest

from pyspark.sql import functions as F

from hoopscope.llm import near_vectors, neighbours, queries

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, key string"


def made_up_vectors(seed=2, n=900, size=32):
    """Random vectors, near copies around chosen cosines, exact copies and unusable rows."""
    rng = np.random.default_rng(seed)
    rows = list(rng.standard_normal((n, size)))
    for _ in range(n // 2):
        base = rows[rng.integers(n // 4)]
        rows.append(base + rng.standard_normal(size) * rng.choice([0.02, 0.1, 0.2, 0.25]) * np.linalg.norm(base) / size ** 0.5)
    rows += [rows[0]] * 30
    rows = [[float(x) for x in np.float32(r)] for r in rows] + [None, [0.0] * size, [None] * size, [float("nan")] * size, []]
    return [(i, v, None if i % 97 == 5 else i % 2 if i < n else 0, "x", "y") for i, v in enumerate(rows)]


def usable(rows):
    return [(i, np.array(v, float), label) for i, v, label, *_ in rows
            if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]


def test_neighbours_recall_and_order(spark):
    rows = made_up_vectors()
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10, block=400).collect()
    ids, values, _ = zip(*usable(rows))
    values, right, total = np.array(values), 0, 0
    for q in [n for n, i in enumerate(ids) if i % 20 == 0]:
        exact = values @ values[q]
        want = [ids[n] for n in sorted(range(len(ids)), key=lambda n: (-exact[n], ids[n])) if n != q][:10]
        got = sorted((r for r in found if r.query_id == ids[q]), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11)) and ids[q] not in [r.vec_id for r in got]
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        assert all(abs(exact[ids.index(r.vec_id)] - r.score) < 1e-9 for r in got)
        right += len({r.vec_id for r in got} & set(want))
        total += 10
    assert right / total >= 0.95
    few = neighbours.nearest_neighbours(spark.createDataFrame(rows[:3], SCHEMA), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_forest_compares_few_rows_of_clustered_vectors():
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.standard_normal((100, 48)), 40, axis=0) + 0.15 * rng.standard_normal((4000, 48))
    forest = neighbours.HashForest(rows, np.linalg.norm(rows, axis=1).max(), 48)
    asked = np.arange(0, 4000, 20)
    right = 0
    for query, found, score in forest.search(rows[asked], asked, np.arange(4000), 10, 0.95):
        exact = rows @ rows[asked[query[0]]]
        exact[asked[query[0]]] = -np.inf
        right += len(set(found) & set(np.argsort(-exact)[:10]))
        assert np.allclose(score, exact[found])
    assert right >= 0.95 * 10 * len(asked)
    assert forest.compared < 0.5 * len(asked) * len(rows)


def test_links_of_near_vectors(spark):
    rows = made_up_vectors(3)
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA), chunk=50).collect()}
    assert len(found) == len(rows)
    good = [(i, v / np.linalg.norm(v), label) for i, v, label in usable(rows) if label is not None]
    values, labels = np.array([v for _, v, _ in good]), np.array([label for *_, label in good])
    linked = (values @ values.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    have = np.array([found[i].n_links for i, *_ in good])
    assert (have <= linked.sum(1)).all() and have.sum() >= 0.97 * linked.sum() > 0
    component = {i: i for i in found}
    for _ in range(20):
        for n, (i, *_) in enumerate(good):
            component[i] = min([component[i], *(component[good[m][0]] for m in np.nonzero(linked[n])[0])])
    assert np.mean([found[i].component_id == c for i, c in component.items()]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert near_vectors.near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def pairs_near_the_limit(size, n):
    """Random unit vectors, each followed by one at a cosine from 0.9801 to 0.983."""
    rng = np.random.default_rng(size)
    base, aside = rng.standard_normal((2, n, size))
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside -= (aside * base).sum(1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = rng.uniform(0.9801, 0.983, n)[:, None]
    return np.stack([base, cosine * base + np.sqrt(1 - cosine ** 2) * aside], 1).reshape(-1, size)


@pytest.mark.parametrize("size", [32, 64, 96])
def test_index_finds_pairs_near_the_limit(spark, size):
    values = pairs_near_the_limit(size, 1000)
    table = spark.createDataFrame([(i, v.tolist(), 0, "x", "y") for i, v in enumerate(values)], SCHEMA.replace("float", "double"))
    linked = np.triu(values @ values.T >= 0.98, 1).sum()
    found = near_vectors.near_vector_groups(table).agg(F.sum("n_links")).first()[0] / 2
    assert linked >= 1000 and 0.98 * linked <= found <= linked


def test_no_byte_of_a_code_is_empty():
    for size in (3, 20, 32, 64, 96):
        values = pairs_near_the_limit(size, 500)
        codes = near_vectors.binary_codes(values, *near_vectors.learn_rotation(values))
        assert codes.shape == (1000, 8) and all(len(np.unique(column)) > 1 for column in codes.T)


def test_queries_on_odd_tables(spark, odd):
    n = spark.read.parquet(f"{odd}/embeddings.parquet").count()
    assert queries.near_duplicate_vectors(spark, odd).count() == n
    assert queries.nearest_vectors(spark, odd).where("rank = 1").count() > 0
