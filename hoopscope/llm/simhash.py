"""Near duplicates by SimHash fingerprints, found through an index over byte positions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from hoopscope.llm.components import connected_components, group_labels
from hoopscope.llm.storage import packed_columns, stored
from hoopscope.llm.workers import free_worker_state

_STEP = 1 << 16
LONGEST = 1024  # fingerprints of a posting list that are compared with each other


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z is lower-cased and words are what ASCII white space separates.  Every
    shingle votes, repeats included; a bit is set if more than half the
    shingle hashes have it.  Without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words))
    starts, ends = starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _STEP):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[at:at + _STEP], ends[at:at + _STEP])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def text_fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text (see ``fingerprint``) as a bigint."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        free_worker_state()
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return prints(text)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with a bigint column ``fingerprint`` (replaced if present)."""
    return docs.withColumn("fingerprint", text_fingerprint(F.col(text), shingle))


def _close_links(members: np.ndarray, free: list[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together the members at most ``bits`` bits apart, which differ only in the bytes ``free``."""
    places = [8 * byte + bit for byte in free for bit in range(8)]
    flips = np.array([sum(1 << p for p in chosen) for n in range(1, bits + 1) for chosen in combinations(places, n)],
                     np.uint64)
    members = np.sort(members.astype(np.int64).view(np.uint64))
    wanted = members[:, None] ^ flips
    at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
    left, flip = np.nonzero(members[at] == wanted)
    labels = group_labels(len(members), left, at[left, flip])
    linked = labels != np.arange(len(members))
    return members[linked].view(np.int64), members[labels[linked]].view(np.int64)


def _tallied_links(members: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together the members at most ``bits`` bits apart, by counting the positional bytes they share."""
    values = np.sort(members.astype(np.int64))
    places = values.view(np.uint8).reshape(-1, 8)
    shared = np.zeros((len(values), len(values)), np.uint8)
    for column in places.T:
        shared += column[:, None] == column
    left, right = np.nonzero(np.triu(shared >= 8 - bits, 1))
    near = np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= bits
    labels = group_labels(len(values), left[near], right[near])
    linked = labels != np.arange(len(values))
    return values[linked], values[labels[linked]]


def _kept(fingerprint: Column, places: tuple[int, ...]) -> Column:
    """The fingerprint with only the bytes at ``places``."""
    mask = sum(255 << (8 * b) for b in places)
    return fingerprint.bitwiseAND(F.lit(mask - 2 ** 64 if mask >> 63 else mask))


def link_fingerprints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all pairs at most ``bits`` (1 to 3) bits apart.

    ``prints`` holds distinct values in ``fingerprint``.  The inverted index
    has four lanes of two positional bytes.  ``bits`` differing bits spoil at
    most as many lanes, so near fingerprints share the others, and posting
    lists are kept for each combination of that many lanes.  Within a list the
    shared positional bytes of every pair are tallied; pairs that reach the
    guaranteed minimum of ``8 - bits`` are verified bit by bit.

    A list of more than ``LONGEST`` values is split by further bytes, until its
    values differ in ``bits`` bytes only: at most ``256 ** bits`` of them.  A
    spanning set of the links is returned instead of every pair.
    """
    lanes = [tuple(b for lane in chosen for b in (2 * lane, 2 * lane + 1)) for chosen in combinations(range(4), 4 - bits)]
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(n).alias("lanes"), _kept(value, places).alias("shared")) for n, places in enumerate(lanes)])
    # Two tasks may hold all fingerprints after the grouping before; the index has several rows for each.
    posted = stored(prints.select("fingerprint").repartition("fingerprint").select("fingerprint", F.explode(keys).alias("key")),
                    "postings")
    sizes = stored(posted.groupBy("key").agg(F.count("*").alias("held")).where("held > 1"), "posting-lists")
    met = posted.join(sizes, "key")
    lists = (met.where(F.col("held") <= LONGEST).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
             .select(F.lit(-1).alias("free"), "members"))
    # Every way to leave ``bits`` bytes free among those outside the lanes of a long list.
    free = list(combinations(range(8), bits))
    ways = F.array(*[F.array(*[F.struct(F.lit(n).alias("free"), _kept(value, tuple(set(range(8)) - set(chosen))).alias("shared"))
                               for n, chosen in enumerate(free) if not set(chosen) & set(places)]) for places in lanes])
    split = (met.where(F.col("held") > LONGEST).select("fingerprint", F.explode(F.get(ways, F.col("key.lanes"))).alias("key"))
             .groupBy("key").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
             .select("key.free", "members"))

    def verify(batches):
        for batch in batches:
            found = [_tallied_links(np.array(members), bits) if n < 0 else _close_links(np.array(members), free[n], bits)
                     for n, members in zip(batch["free"].to_pylist(), batch["members"].to_pylist())]
            ends = [np.concatenate([f[k] for f in found]) if found else np.array([], np.int64) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

    return lists.unionByName(split).mapInArrow(verify, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", bits: int = 2) -> DataFrame:
    """Fingerprinted rows with ``component_id``, the smallest id reachable over links of at most ``bits`` bits.

    ``docs`` must hold ``fingerprint``; it is read several times, so pass a
    stored table.  Equal fingerprints are linked.  Null ids count as larger
    than any other: a group of null ids alone has a null ``component_id``.
    ``group_root`` names the group itself, also where ids are null.
    """
    docs = docs.drop("component_id", "group_root")
    prints = docs.groupBy("fingerprint").agg(F.min(doc_id).alias("least"))
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), bits))
    placed = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("group_root", F.coalesce("root", "fingerprint")).drop("root"))
    names = placed.groupBy("group_root").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "group_root").select("fingerprint", "group_root", "component_id")
    return docs.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                         bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the smallest id, of equal ids any one row.

    A null id stays only where its group has no other.  Texts without words,
    null ones included, are copies of each other.
    """
    marked = stored(docs.select(packed_columns(docs).alias("doc"), F.col(doc_id).alias("id"),
                                F.monotonically_increasing_id().alias("row"),
                                text_fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    groups = near_duplicate_groups(marked.select("id", "row", "fingerprint"), "id", bits)
    first = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    keepers = groups.groupBy("group_root").agg(F.min(first).alias("keep")).select("keep.row")
    return marked.join(keepers, "row", "left_semi").select("doc.*")
