"""Exact token counts at every prefix of a text."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from hoopscope.llm.word_ids import KnownWords, text_pieces
from hoopscope.llm.workers import worker_state

# How byte-level tokenizers split a text before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_RUNS = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")
_PAIRS = 2_000_000


def _byte_letters() -> str:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


class PrefixCounter:
    """Counts the tokens of every prefix by dynamic programming.

    In byte-pair encoding a sequence of tokens is the encoding of its text
    exactly if each two neighbours are left apart when merged alone.  So the
    last token of a prefix is the one whose left neighbour, the last token of
    the shorter prefix, stays apart from it, and the count is one more.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.letters = _byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        # Tokens are numbered: the single bytes first, then one for each merge.
        self.token = {letter: n for n, letter in enumerate(self.letters)}
        self.joins: dict[int, dict[int, int]] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for order, (a, b) in enumerate(merges):
            left, right, made = self.token[a], self.token[b], self.token.setdefault(a + b, len(self.token))
            self.joins.setdefault(left, {})[right] = order
            self.parts.setdefault(made, (left, right, order))
        self.longest = max(map(len, self.token))
        specials = [t["content"] for t in stored.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart_known: dict[int, bool] = {}
        self.known = KnownWords(lambda words: map(self._word, words))

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one edge while the token is merged, each with the merge that consumes it."""
        if token not in self.edges[side]:
            found, until, at = [], float("inf"), token
            while at in self.parts:
                found.append((at, until))
                until, at = self.parts[at][2], self.parts[at][side]
            self.edges[side][token] = [*found, (at, until)]
        return self.edges[side][token]

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens."""
        for a, a_until in self._edge(left, 1):
            if joins := self.joins.get(a):
                for b, b_until in self._edge(right, 0):
                    # Both symbols must still be there; of equal merges the left one comes first.
                    if (order := joins.get(b)) is not None and order < a_until and order <= b_until:
                        return False
        return True

    def _word(self, word: str) -> bytes:
        """Changes of the token count with each character of one word."""
        raw = word.encode("utf-8", "replace")
        text = word if raw.isalpha() else "".join([self.letters[b] for b in raw])
        counts, last = [0], [-1]
        token_of, apart = self.token.get, self.apart_known
        for end in range(1, len(text) + 1):
            for start in range(end - self.longest if end > self.longest else 0, end):
                if (token := token_of(text[start:end])) is None:
                    continue
                if start:
                    pair = last[start] << 32 | token
                    if (free := apart.get(pair)) is None:
                        free = apart[pair] = self._apart(last[start], token)
                    if not free:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        if len(apart) > _PAIRS:
            apart.clear()
        if len(raw) == len(word):
            found = np.array(counts[1:])
        else:
            found = np.array(counts)[np.cumsum([len(c.encode("utf-8", "replace")) for c in word])]
        if word in ("'re", "'ve", "'ll"):  # without its last letter this is a mark and a word
            found[1] = 2
        found[1:] -= found[:-1].copy()
        return found.astype("<i2").tobytes()

    def _plain(self, text: str) -> np.ndarray:
        """Count at every prefix of a text without special tokens, the empty one first."""
        counts = np.zeros(len(text) + 1, np.int64)
        changes = b"".join([self.known.joined([_WORDS.findall(piece)])[0] for piece in text_pieces(text)])
        np.cumsum(np.frombuffer(changes, "<i2"), out=counts[1:])
        # The last character of a run of white space belongs to the next word, but only once that has begun.
        for run in _RUNS.finditer(text):
            counts[run.end()] = counts[run.start()] + np.frombuffer(self.known.joined([[run[0]]])[0], "<i2").sum()
        return counts

    def counts(self, text: str | None) -> np.ndarray:
        """Token count of ``text[:n]`` for every ``n`` from 0 to its length."""
        found, base, at, text = [np.zeros(1, np.int64)], 0, 0, text or ""
        for special in self.special.finditer(text):
            # Until its last character a special token is ordinary text.
            part = self._plain(text[at:special.end() - 1])
            found.append(base + part[1:])
            base += int(self._plain(text[at:special.start()])[-1]) + 1
            found.append(np.array([base]))
            at = special.end()
        found.append(base + self._plain(text[at:])[1:])
        return np.concatenate(found)

    def steps(self, text: str | None) -> bytes:
        """The change of the count with each character, as 16-bit integers."""
        return np.diff(self.counts(text)).astype("<i2").tobytes()


def tokens_of_prefix(steps: bytes, characters: int) -> int:
    """Token count of the first ``characters`` characters, from a stored table."""
    return int(np.frombuffer(steps, "<i2")[:characters].sum(dtype=np.int64))


def longest_prefix(steps: bytes, limit: int) -> int:
    """Most characters a text can keep within ``limit`` tokens, from a stored table."""
    counts = np.concatenate([[0], np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64)])
    return int(np.nonzero(counts <= limit)[0][-1])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text: str = "text", keep_steps: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens`` of each whole text (null: 0) and ``fit_chars``, the most characters within ``limit``.

    ``tokenizer`` is the JSON file of a byte-level byte-pair tokenizer.  With
    ``keep_steps`` the count at every prefix is stored in ``token_steps``, for
    ``tokens_of_prefix`` and ``longest_prefix``.  Columns of these names are
    replaced.
    """
    kind = "struct<n_tokens: bigint, fit_chars: bigint, token_steps: binary>"

    @F.arrow_udf(kind)
    def count(texts: pa.Array) -> pa.Array:
        counter = worker_state(("prefixes", tokenizer), lambda: PrefixCounter(tokenizer))
        totals, fits, steps = [], [], []
        for value in texts:
            counts = counter.counts(value.as_py())
            totals.append(int(counts[-1]))
            fits.append(int(np.nonzero(counts <= limit)[0][-1]))
            steps.append(np.diff(counts).astype("<i2").tobytes() if keep_steps else None)
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fits, pa.int64()),
                                           pa.array(steps, pa.binary())], ["n_tokens", "fit_chars", "token_steps"])

    names = ["n_tokens", "fit_chars"] + ["token_steps"] * keep_steps
    return (docs.drop(*names).withColumn("_counted", count(F.col(text)))
            .select("*", *[f"_counted.{n}" for n in names]).drop("_counted"))
