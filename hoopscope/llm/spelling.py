"""Grouping spelling variants: words one edit apart, found by comparing tiles of words as matrices."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hoopscope.llm.storage import stored
from hoopscope.llm.word_ids import text_pieces

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
BLOCK = 4096          # words of one group that are compared with each other in one task
_TILE = 256
_HELD = 400_000


def _lower(word: str) -> str:
    """A-Z in lower case, all else as it is."""
    return word.lower() if word.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), word)


def count_words(docs: DataFrame, least: int = 6, often: int = 5, text: str = "text") -> DataFrame:
    """Words of at least ``least`` letters that occur ``often`` times or more: ``word``, ``n``.

    Words are maximal runs of Latin letters in whole texts, with A-Z in lower
    case.  Null texts have none.  Counts are added up within each task before
    they are shuffled.
    """
    def count(batches):
        runs: Counter[str] = Counter()

        def batch_of(found):
            total: Counter[str] = Counter()
            for run, n in found.items():
                if len(run) >= least:
                    total[_lower(run)] += n
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                for piece in text_pieces(body or ""):
                    runs.update(LETTERS.findall(piece))
                if len(runs) > _HELD:
                    yield batch_of(runs)
                    runs = Counter()
        yield batch_of(runs)

    return (docs.select(text).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= often))


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, padded to ``width``: one row for each place, one column for each word."""
    codes = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    kind = np.uint8 if codes.max(initial=0) < 256 else np.uint32
    return np.ascontiguousarray(codes.reshape(-1, width).T, kind)


def _shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many places from the first on every two words have in common."""
    same = np.ones((one.shape[1], other.shape[1]), bool)
    total = np.zeros(same.shape, np.uint8 if len(one) < 256 else np.int32)
    for x, y in zip(one, other):
        same &= x[:, None] == y
        if not same.any():
            break
        total += same
    return total.astype(np.int32)


def near_pairs(words: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of words of one group that are one edit apart, and how much the two share at the start.

    ``words`` are sorted by ``groups``.  They are cut into tiles, and each tile
    is compared as a whole with those that hold words of its groups.  What two
    words share at the start and at the end reaches the longer length minus
    one exactly if a single insertion, deletion or replacement parts them.
    """
    sizes = np.array([len(w) for w in words], np.int32)
    tiles = [slice(at, at + _TILE) for at in range(0, len(words), _TILE)]
    found = [(np.zeros(0, np.int64),) * 3]
    for t, one in enumerate(tiles):
        for other in tiles[t:]:
            if groups[other][0] > groups[one][-1]:
                break
            width = int(max(sizes[one].max(), sizes[other].max())) + 1
            starts = _shared(_codes(words[one], width), _codes(words[other], width))
            ends = _shared(_codes([w[::-1] for w in words[one]], width), _codes([w[::-1] for w in words[other]], width))
            a, b = sizes[one][:, None], sizes[other]
            near = (starts + ends >= np.maximum(a, b) - 1) & (np.abs(a - b) <= 1) & (groups[one][:, None] == groups[other])
            i, j = np.nonzero(near & (starts < np.maximum(a, b)))  # equal words are no pair
            once = i + one.start < j + other.start
            found.append((i[once] + one.start, j[once] + other.start, starts[i[once], j[once]]))
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words one edit apart, in both orders: ``word``, ``other``, ``n`` (of the other).

    An edit leaves the first or the second half of the shorter word whole, so
    near words meet in a group with an equal half.  Groups too large for a task
    are cut into blocks, and every two blocks are compared in a task.  Words
    that meet several times are reported once: where their first halves are
    equal if they are, and where their own two blocks meet.
    """
    size = F.char_length("word")
    keys = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.struct(shorter.alias("shorter"), F.lit(0).alias("end"), F.substring("word", F.lit(1), half).alias("half")),
                 F.struct(shorter.alias("shorter"), F.lit(1).alias("end"), F.right("word", shorter - half).alias("half"))]
    keyed = stored(words.select("word", "n", F.explode(F.array(*keys)).alias("key")), "word-halves")
    counts = stored(keyed.groupBy("key").agg(F.count("*").alias("held")).where("held > 1"), "shared-halves")
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    dealt = (keyed.join(counts, "key").select("key", "word", "n", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("far"))
             .select("key.*", F.least("own", "far").alias("low"), F.greatest("own", "far").alias("high"), "own", "word", "n"))
    group = ["shorter", "end", "half", "low", "high"]

    def compare(batches):
        held: list[tuple] = []

        def pairs(rows):
            shorter, end, _, low, high, own, words, n = zip(*rows)
            groups = np.cumsum([0] + [a[:5] != b[:5] for a, b in zip(rows, rows[1:])])
            left, right, start = near_pairs(list(words), groups)
            size, least = np.array([len(w) for w in words]), np.array(shorter)
            once = np.minimum(size[left], size[right]) == least[left]
            once &= (np.array(end)[left] == 0) | (start < least[left] // 2)
            once &= (np.array(own)[left] != np.array(own)[right]) | (np.array(low) == np.array(high))[left]
            left, right = left[once], right[once]
            one, other = pa.array(np.concatenate([left, right])), pa.array(np.concatenate([right, left]))
            words = pa.array(words, pa.string())
            return pa.RecordBatch.from_arrays([words.take(one), words.take(other), pa.array(n, pa.int64()).take(other)],
                                              ["word", "other", "n"])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if len(held) >= BLOCK and row[:5] != held[-1][:5]:
                    yield pairs(held)
                    held = []
                held.append(row)
        if held:
            yield pairs(held)

    return (dealt.select(*group, "own", "word", "n").repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(compare, "word string, other string, n bigint"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """What each word is probably a misspelling of: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` holds different words with their counts ``n``.  Words are near if
    one inserted, deleted or replaced letter parts them; ``n_near`` counts
    them.  The ``form`` of a word is its most frequent near word (ties: the
    smallest in code point order) if that is at least ``times`` as frequent,
    else null.  ``root`` follows forms to the last, and is the word itself if
    it has none.  Null words are left out.
    """
    words = stored(words.where("word is not null").select("word", "n"), "words")
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("other")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.rank") >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(often, -F.col("best.rank")).alias("form_n")), "forms")
    # Each form is ``times`` as frequent as its word, so chains are short; every pass doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
