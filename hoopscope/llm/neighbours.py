"""Nearest neighbours by inner product with a forest of hash prefixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hoopscope.llm.storage import stored
from hoopscope.llm.vectors import matrix, vector_bytes

_BITS = 32
_TOGETHER = 256


class HashForest:
    """Sorted arrays of long hash strings, one for each tree.

    A bit of a hash tells the side of a random plane.  Rows get one more
    coordinate that makes all of them ``reach`` long; the angle to a query
    then orders them by inner product.
    """

    def __init__(self, rows: np.ndarray, reach: float, trees: int):
        self.rows, self.reach, self.trees = rows, reach, trees
        self.compared = 0  # products computed so far, of a query and a row found for it
        self.planes = np.random.default_rng(17).standard_normal((rows.shape[1] + 1, trees * _BITS))
        rest = np.sqrt(np.maximum(reach ** 2 - (rows ** 2).sum(1), 0))
        hashes = self._hashes(np.column_stack([rows, rest]))
        self.order = np.argsort(hashes, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(hashes, self.order.T, axis=0).T.copy()

    def _hashes(self, rows: np.ndarray) -> np.ndarray:
        sides = (rows @ self.planes > 0).reshape(len(rows), self.trees, _BITS)
        return np.packbits(sides, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def search(self, queries: np.ndarray, own: np.ndarray, names: np.ndarray, k: int, recall: float):
        """Yield (query, row, score) arrays: the ``k`` best rows found for each query but its ``own`` row.

        Each query descends to the longest prefix it shares with any row of a
        tree and then ascends in all trees at once, bit by bit.  Only rows found
        on the way are compared with it.  It stops at the depth where rows as
        near as its k-th best so far would have shown up with probability
        ``recall``.
        """
        n = len(self.rows)
        hashes = self._hashes(np.column_stack([queries, np.zeros(len(queries))]))
        lengths = np.linalg.norm(queries, axis=1)
        needed = np.log(1 - (1 - recall) ** (1 / self.trees))
        for q, query in enumerate(queries):
            if q % _TOGETHER == 0:
                matches = self._matches(hashes[q:q + _TOGETHER])
            first, last = matches[:, :, :, q % _TOGETHER]
            # Fewer than k rows, beside the query's own in every tree, decide nothing yet.
            depth = max(np.flatnonzero((last - first).sum(1) >= k + self.trees), default=0)
            score, seen, top = np.full(n, -np.inf), np.zeros(n, bool), np.empty(0)
            if own[q] >= 0:
                seen[own[q]] = True
            while True:
                here = np.zeros(n, bool)
                for tree in range(self.trees):
                    here[self.order[tree, first[depth, tree]:last[depth, tree]]] = True
                new = np.flatnonzero(here & ~seen)
                seen[new] = True
                score[new] = self.rows[new] @ query
                self.compared += len(new)
                top, bound, target = np.concatenate([top, score[new]]), -np.inf, 0
                if len(top) >= k:
                    top = np.partition(top, -k)[-k:]
                    bound = top[0]
                    angle = np.arccos(np.clip(bound / (lengths[q] * self.reach), -1, 1 - 1e-12))
                    target = int(needed / np.log(1 - angle / np.pi))
                if depth <= target:
                    break
                depth -= 1
            found = np.flatnonzero(np.isfinite(score) & (score >= bound - 1e-9))
            exact = np.einsum("ij,j->i", self.rows[found], query)
            best = np.lexsort((names[found], -exact))[:k]
            yield np.full(len(best), q), found[best], exact[best]

    def _matches(self, hashes: np.ndarray) -> np.ndarray:
        """First and last place of the rows that share a prefix with each query: by end, depth, tree and query."""
        places = np.empty((2, _BITS + 1, self.trees, len(hashes)), int)
        for depth in range(_BITS + 1):
            low = hashes >> (_BITS - depth) << (_BITS - depth)
            for tree in range(self.trees):
                places[0, depth, tree] = np.searchsorted(self.sorted[tree], low[:, tree])
                places[1, depth, tree] = np.searchsorted(self.sorted[tree], low[:, tree] + (1 << (_BITS - depth)))
        return places


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding", trees: int = 48, recall: float = 0.95,
                       block: int = 16384) -> DataFrame:
    """The ``k`` rows of largest inner product with each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` chooses the query rows; candidates are all rows but the
    query's own.  Ties go to the smaller id.  Vectors that are null or zero,
    or hold null or non-finite numbers, take no part; only vectors of the same
    length are compared.  Other columns are ignored.

    Rows and queries are dealt into blocks of about ``block`` rows.  A task
    builds the forest of one block of rows and searches it for one block of
    queries; the best of all blocks are merged.
    """
    usable = (vectors.select(F.col(vec_id).alias("vec_id"), vector_bytes(F.col(embedding)).alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
              .where("vector is not null").withColumn("row", F.monotonically_increasing_id()))
    rows = stored(usable, "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    many, few = -(-total // block) or 1, -(-asking // block) or 1
    spread = F.xxhash64("row")
    key = [F.octet_length("vector").alias("size")]
    members = rows.select(*key, "vec_id", "vector", "row", F.lit(False).alias("asks"),
                          F.pmod(spread, F.lit(many)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(few - 1))).alias("part"))
    askers = rows.where("asks").select(*key, "vec_id", "vector", "row", "asks",
                                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(many - 1).cast("bigint")))
                                       .alias("block"),
                                       F.pmod(spread, F.lit(few)).cast("int").alias("part"))
    schema = "query_row bigint, query_id bigint, vec_id bigint, score double"

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        held, wanted = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        empty = [np.array([], np.int64)] * 3
        found = [empty]
        if len(held) and len(wanted):
            values, questions = matrix(held["vector"]), matrix(wanted["vector"])
            numbers, names = held["row"].to_numpy(), held["vec_id"].to_numpy()
            place = {row: n for n, row in enumerate(numbers.tolist())}
            own = np.array([place.get(row, -1) for row in wanted["row"].to_pylist()])
            reach = np.linalg.norm(values, axis=1).max()
            found += list(HashForest(values, reach, trees).search(questions, own, names, k, recall))
        query, row, score = (np.concatenate(c) for c in zip(*found))
        query, row = pa.array(query.astype(np.int64)), pa.array(row.astype(np.int64))
        return pa.table({"query_row": wanted["row"].take(query), "query_id": wanted["vec_id"].take(query),
                         "vec_id": held["vec_id"].take(row), "score": pa.array(score.astype(float))})

    found = members.unionByName(askers).groupBy("size", "block", "part").applyInArrow(search, schema)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
