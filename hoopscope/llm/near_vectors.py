"""Near-duplicate embeddings by learned binary codes and Hamming tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hoopscope.llm.components import connected_components, group_labels
from hoopscope.llm.storage import stored
from hoopscope.llm.vectors import matrix, vector_bytes

_BYTES = 8


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation whose signs are balanced binary codes: iterative quantisation.

    The sample is projected to its principal components; then codes are taken
    as signs, and the rotation that brings the data closest to its codes is
    solved for, in turns.  Vectors of fewer numbers than the code has bits get
    random planes for the rest: a bit that is always zero would tell nothing,
    and an empty byte would bring all rows together.
    """
    centre, bits = sample.mean(0), 8 * _BYTES
    data = sample - centre
    _, axes = np.linalg.eigh(data.T @ data)
    axes = axes[:, ::-1][:, :bits]
    data = data @ axes
    rng = np.random.default_rng(23)
    turn = np.linalg.qr(rng.standard_normal((data.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(data @ turn > 0, 1.0, -1.0).T @ data)
        turn = (left @ right).T
    return centre, np.column_stack([axes @ turn, rng.standard_normal((len(axes), bits - axes.shape[1]))])


def binary_codes(rows: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Sign bits of the rotated rows, eight bytes each."""
    return np.packbits((rows - centre) @ rotation > 0, axis=1)


def near_vector_groups(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                       label: str = "label", sample: int = 10_000, chunk: int = 2048) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows of equal label link if their cosine is at least ``least``.  Null
    labels, and vectors that are null or zero or hold null or non-finite
    numbers, link with nothing.  ``component_id`` is the smallest id
    reachable; ``kept`` marks the rows that have it.  Other columns are
    ignored.

    The rotation is learned on ``sample`` rows; every row is indexed.  The
    64-bit codes are cut into 8 tables of a byte.  Two rows are compared if a
    byte is equal and its neighbour byte differs in at most one bit, and then
    by their original vectors.  Equal vectors are indexed once.  Crowded table
    entries are split into chunks that are compared pair by pair of chunks,
    and tasks return counts and a spanning set of links, not the pairs.
    """
    rows = stored(vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                                 vector_bytes(F.col(embedding)).alias("vector"))
                  .withColumn("key", F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(),
                                            F.md5(F.concat(F.col("label").cast("string").cast("binary"), F.lit(b":"), "vector")))),
                  "vectors")
    different = stored(rows.where("key is not null").groupBy("key", "label", "vector")
                       .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
                       .withColumn("node", F.monotonically_increasing_id()), "different-vectors")
    # A bounded sample, the same whichever way the rows are stored.
    learned: dict[int, list[bytes]] = {}
    for row in different.select("vector", "key").orderBy("key").limit(sample).collect():
        learned.setdefault(len(row["vector"]), []).append(bytes(row["vector"]))
    rotations = {size: learn_rotation(_unit(np.frombuffer(b"".join(found)).reshape(len(found), -1)))
                 for size, found in learned.items()}

    @F.arrow_udf("binary")
    def code(found: pa.Array) -> pa.Array:
        codes = []
        for raw in found.to_pylist():
            row = np.frombuffer(raw)[None]
            if len(raw) not in rotations:  # a length that the sample lacks
                rotations[len(raw)] = learn_rotation(np.eye(row.shape[1]))
            codes.append(binary_codes(_unit(row), *rotations[len(raw)]).tobytes())
        return pa.array(codes, pa.binary())

    coded = stored(different.withColumn("code", code("vector")), "codes")
    entry = ["label", "size", "place", "byte"]
    entries = (coded.select("node", "copies", "label", "vector", "code", F.octet_length("vector").alias("size"),
                            F.explode(F.sequence(F.lit(0), F.lit(_BYTES - 1))).alias("place"))
               .withColumn("byte", F.expr("substring(code, place + 1, 1)")))
    crowds = (entries.groupBy(*entry).agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("chunks", F.ceil(F.col("n") / chunk)).drop("n"))
    dealt = (entries.join(crowds, entry).withColumn("own", F.pmod(F.xxhash64("node"), F.col("chunks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
             .select(*entry, "first", "second", "own", "node", "copies", "vector", "code"))

    def compare(table: pa.Table) -> pa.Table:
        place, own = table["place"][0].as_py(), table["own"].to_numpy()
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(-1, _BYTES)
        apart = table["first"][0].as_py() != table["second"][0].as_py()
        left = np.nonzero(own == table["first"][0].as_py())[0]
        right = np.nonzero(own == table["second"][0].as_py())[0] if apart else left
        near = np.bitwise_count(codes[left, place ^ 1][:, None] ^ codes[right, place ^ 1]) <= 1
        if not apart:
            near = np.triu(near, 1)
        a, b = left[:0], right[:0]
        if near.any():
            values = _unit(matrix(table["vector"]))
            i, j = np.nonzero(near & (values[left] @ values[right].T >= least))
            a, b = left[i], right[j]
            # A pair counts in the first table where it meets.
            differ = np.bitwise_count(codes[a, :place + 1] ^ codes[b, :place + 1])
            beside = np.bitwise_count(codes[a][:, np.arange(place + 1) ^ 1] ^ codes[b][:, np.arange(place + 1) ^ 1])
            new = ~((differ == 0) & (beside <= 1))[:, :place].any(1)
            a, b = a[new], b[new]
        copies, nodes = table["copies"].to_numpy(), table["node"].to_numpy()
        links = np.bincount(a, copies[b], len(own)) + np.bincount(b, copies[a], len(own))
        linked = np.nonzero(links)[0]
        return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64),
                         "root": nodes[group_labels(len(own), a, b)[linked]]})

    met = stored(dealt.groupBy(*entry, "first", "second").applyInArrow(compare, "node bigint, links bigint, root bigint"),
                 "vector-links")
    roots = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (different.select("key", "node", "copies", "least_id")
             .join(met.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least_ids = found.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = found.join(least_ids, "root").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return (rows.join(named, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
