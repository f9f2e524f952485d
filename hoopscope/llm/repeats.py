"""Removing long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from hoopscope.llm.storage import packed_columns, stored, stored_by
from hoopscope.llm.workers import free_worker_state

STARTS = 32  # window starts, relative to their anchor, that are compared together
_STEP = 1 << 19
_GROUP = 512
_CORE, _LAST = 256, 257

_MIX = np.random.default_rng(11).integers(0, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def anchor_size(length: int) -> int:
    """Bytes of the strings that anchor windows of ``length`` bytes: the largest power of two up to a third of it."""
    return 1 << max(length // 3, 2).bit_length() - 1


def window_anchors(text: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` bytes, where its anchor starts: the leftmost string of ``anchor_size`` with the least hash.

    The anchor depends on nothing but the window's bytes, so equal windows
    have equal anchors at equal places.
    """
    gram = anchor_size(length)
    found, span = [], length - gram + 1
    for start in range(0, len(text) - length + 1, _STEP):
        part = text[start:start + _STEP + length - 1]
        value = _MIX[part]
        for reach in (2 ** n for n in range(gram.bit_length() - 1)):  # hash of 2, 4, ... bytes from each place
            value = value[:-reach] * np.uint64(0x9E3779B97F4A7C15) + (value[reach:] ^ (value[reach:] >> np.uint64(29)))
        value = (value ^ value >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        value = value >> np.uint64(24) << np.uint64(24) | np.arange(len(value), dtype=np.uint64)
        # Least value of every span: suffix minima of one block meet prefix minima of the next.
        count = len(value) - span + 1
        blocks = np.pad(value, (0, -len(value) % span), constant_values=np.uint64(2 ** 64 - 1)).reshape(-1, span)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        least = np.minimum(ahead[:count], behind[span - 1:span - 1 + count])
        found.append((least & np.uint64(2 ** 24 - 1)).astype(np.int64) + start)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _anchor_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text with the first and last window start that each stands for."""
    anchors = window_anchors(np.frombuffer(text, np.uint8), length)
    if not len(anchors):
        return anchors, anchors, anchors
    first = np.nonzero(np.diff(anchors, prepend=-1))[0]
    return anchors[first], first, np.append(first[1:], len(anchors)) - 1


def _anchor_hashes(text: bytes, anchors: np.ndarray, length: int) -> list[int]:
    size = anchor_size(length)
    return [xxhash.xxh3_64_intdigest(text[a:a + size]) - 2 ** 63 for a in anchors.tolist()]


def repeated_starts(groups: np.ndarray, lefts: list[bytes], rights: list[bytes]) -> list[int]:
    """Which window starts of each piece also occur in another piece of its group, as bit masks.

    All pieces of a group share a core; a piece is the bytes before and after
    it.  Writing the core as one symbol, a window is ``STARTS`` symbols long.
    The pieces of a group are sorted by suffix, and intervals of equal
    prefixes are extended backwards through the Burrows-Wheeler transform,
    breadth first: prefixes of length 0 part some neighbours, those of length
    1 more, and so on.  Neighbours not parted when the prefixes reach
    ``STARTS`` symbols share a window, and the search ends there.
    """
    strings = [np.concatenate([np.frombuffer(a, np.uint8).astype(np.int64), [_CORE],
                               np.frombuffer(b, np.uint8), [_LAST]]) for a, b in zip(lefts, rights)]
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes) - sizes
    symbols, owner = np.concatenate(strings), np.repeat(np.arange(len(strings)), sizes)
    n = len(symbols)
    # Suffix order within groups by doubling; every end mark is a symbol of its own.
    key = groups[owner] * (n + 512) + np.where(symbols == _LAST, 512 + owner, symbols)
    rank = np.unique(key, return_inverse=True)[1]
    reach = 1
    while rank.max() < n - 1:
        rank = np.unique(rank * (n + 1) + np.append(rank[reach:], np.zeros(min(reach, n), np.int64)), return_inverse=True)[1]
        reach *= 2
    order = np.argsort(rank)
    # The symbol before each suffix, the place of the suffix one longer, and the nearest equal symbols.
    is_first = np.zeros(n, bool)
    is_first[starts] = True
    before = np.where(is_first[order], -1, symbols[order - 1])
    longer = rank[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    parted = np.zeros(n + 1, bool)
    edges = np.append(np.nonzero(np.diff(groups[owner[order]], prepend=-1))[0], n)
    parted[edges] = True
    ends = np.nonzero(symbols[order] == _LAST)[0]
    parted[ends] = parted[ends + 1] = True
    low, high = edges[:-1], edges[1:]
    for length in range(STARTS):
        width = high - low
        at = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
        bottom, top = np.repeat(low, width), np.repeat(high, width)
        usable = before[at] >= 0
        low = np.sort(longer[at[usable & (previous[at] < bottom)]])
        high = np.sort(longer[at[usable & (following[at] >= top)]]) + 1
        fresh = ~parted[high] | ~parted[low]
        parted[high] = parted[low] = True
        low, high = low[fresh], high[fresh]
        if length == 0:  # suffixes that are an end mark alone are intervals of one
            low, high = np.concatenate([low, ends]), np.concatenate([high, ends + 1])
    shared = order[~parted[:-1] | ~parted[1:]]
    masks = [0] * len(strings)
    for place, piece in zip((shared - starts[owner[shared]]).tolist(), owner[shared].tolist()):
        if place <= len(lefts[piece]):
            masks[piece] |= 1 << place
    return masks


def _pieces(text: bytes, wanted: set[int], length: int) -> dict[tuple[bytes, bytes, bytes], list[int]]:
    """Windows of a text with a wanted anchor: core and margins of each piece, and where its first window starts."""
    found: dict[tuple[bytes, bytes, bytes], list[int]] = {}
    anchors, firsts, lasts = _anchor_runs(text, length)
    for anchor, first, last, value in zip(anchors.tolist(), firsts.tolist(), lasts.tolist(),
                                          _anchor_hashes(text, anchors, length)):
        if value in wanted:
            for part in range((anchor - last) // STARTS, (anchor - first) // STARTS + 1):
                high = anchor - part * STARTS
                low = high - STARTS + 1
                start, end = max(first, low), min(last, high)
                core = xxhash.xxh3_128_digest(text[high:low + length])
                found.setdefault((core, text[start:high], text[low + length:end + length]), []).append(start)
    return found


def _arrays(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema)], [n for n, _ in schema])


def _piece_masks(pieces: DataFrame) -> DataFrame:
    """Which window starts of each different piece occur more than once: ``piece``, ``mask``."""
    parts = ["piece", "core", "left", "right"]
    cores = stored(pieces.groupBy("core").agg(F.sum(F.size("starts")).alias("total")).where("total > 1").select("core"),
                   "repeated-cores")
    different = stored(pieces.join(cores, "core").groupBy(*parts).agg(F.sum(F.size("starts")).alias("n")), "different-pieces")
    counted = different.join(different.groupBy("core").agg(F.count("*").alias("variants")), "core")
    width = F.octet_length("left") + F.octet_length("right") + 2 - STARTS
    whole = F.expr(f"shiftleft(1L, octet_length(left) + octet_length(right) + {2 - STARTS}) - 1")
    repeated = different.where("n > 1").select("piece", whole.alias("mask"))

    def compare(batches):
        held: list[tuple] = []

        def masks(rows):
            groups = np.unique([r[1].hex() for r in rows], return_inverse=True)[1]
            found = repeated_starts(groups, [r[2] for r in rows], [r[3] for r in rows])
            return _arrays([(row[0], mask) for row, mask in zip(rows, found) if mask],
                           [("piece", pa.binary()), ("mask", pa.int64())])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if len(held) >= 16 * _GROUP and row[1] != held[-1][1]:
                    yield masks(held)
                    held = []
                held.append(row)
        if held:
            yield masks(held)

    # Pieces of one core lie together; a group in this branch has a bounded number of them.
    suffixes = (counted.where(f"variants between 2 and {_GROUP}").select(*parts)
                .repartition("core").sortWithinPartitions("core")
                .mapInArrow(compare, "piece binary, mask bigint"))
    # Cores with more variants than that are split: their windows are counted one by one.
    start = F.explode(F.sequence(F.lit(0), width - 1))
    windows = (counted.where(f"variants > {_GROUP}").select(*parts, start.alias("start"))
               .withColumn("head", F.expr("substring(left, start + 1)"))
               .withColumn("tail", F.expr(f"substring(right, 1, {STARTS - 1} - octet_length(head))")))
    often = windows.groupBy("core", "head", "tail").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    split = (windows.join(often, ["core", "head", "tail"]).groupBy("piece")
             .agg(F.expr("bit_or(shiftleft(1L, start))").alias("mask")))
    return repeated.unionAll(suffixes).unionAll(split).groupBy("piece").agg(F.bit_or("mask").alias("mask"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """``docs`` without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes and strings never reach across documents; they are
    judged on the texts as given.  ``text`` becomes what is left (bytes of
    characters cut apart are dropped from it), null stays null.  Added, or
    replaced: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256`` of the remaining bytes.

    Every different text is searched once.  Windows are grouped by an anchor
    that equal windows share, so that repeated strings meet whichever
    documents hold them; anchors that occur once are dropped early.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    rest = docs.drop(*added)
    key = F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    texts = stored_by(docs.select(key.alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body")).groupBy("key")
                      .agg(F.count("*").alias("copies"), F.first("body").alias("body")), "texts", "key")

    def anchors(batches):
        free_worker_state()
        for batch in batches:
            found = [_anchor_hashes(t, _anchor_runs(t, length)[0], length)
                     for t in (b.encode("utf-8", "replace") for b in batch["body"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["key"].cast(pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                                             ["key", "anchors"])

    listed = stored(texts.where(F.octet_length("body") >= length).select("key", "body")
                    .mapInArrow(anchors, "key binary, anchors array<bigint>"), "anchors")
    listed = listed.select("key", F.explode("anchors").alias("anchor"))
    often = stored(listed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    wanted = listed.join(often, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))

    def cut(batches):
        free_worker_state()
        schema = [("key", pa.binary()), ("piece", pa.binary()), ("core", pa.binary()), ("left", pa.binary()), ("right", pa.binary()),
                  ("starts", pa.list_(pa.int32()))]
        for batch in batches:
            for name, body, repeated in zip(*[batch[c].to_pylist() for c in ("key", "body", "anchors")]):
                found = _pieces(body.encode("utf-8", "replace"), set(repeated), length)
                yield _arrays([(name, xxhash.xxh3_128_digest(bytes([len(p[1])]) + b"".join(p)), *p, starts)
                               for p, starts in found.items()], schema)

    pieces = stored(texts.select("key", "body").join(wanted, "key").mapInArrow(
        cut, "key binary, piece binary, core binary, left binary, right binary, starts array<int>"), "pieces")
    spans = (pieces.select("key", "piece", "starts").join(stored(_piece_masks(pieces), "masks"), "piece")
             .groupBy("key").agg(F.collect_list(F.struct("starts", "mask")).alias("spans")))

    def strip(batches):
        schema = [("key", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                  ("kept_sha256", pa.string()), ("kept", pa.string())]
        for batch in batches:
            rows = []
            for name, copies, body, found in zip(*[batch[c].to_pylist() for c in ("key", "copies", "body", "spans")]):
                raw = body.encode("utf-8", "replace")
                edges = np.zeros(len(raw) + 1, np.int64)
                if copies > 1 and len(raw) >= length:
                    edges[0], edges[-1] = 1, -1
                for span in found or []:
                    bits = np.nonzero(np.array([span["mask"] >> b & 1 for b in range(STARTS)]))[0]
                    starts = (np.array(span["starts"])[:, None] + bits).ravel()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if gone.any() else raw
                rows.append((name, len(raw), len(raw) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            yield _arrays(rows, schema)

    done = texts.join(spans, "key", "left").select("key", "copies", "body", "spans").mapInArrow(
        strip, "key binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string")
    others = F.struct(F.col(text).isNotNull().alias("has_text"), packed_columns(rest, text).alias("columns"))
    kept = [F.when(F.col("doc.has_text"), F.col("kept")).alias(text) if c == text else F.col("doc.columns").getField(c).alias(c)
            for c in rest.columns]
    return rest.select(key.alias("key"), others.alias("doc")).join(done, "key").select(*kept, *added)
