"""SentencePiece encoding by merge rounds over NumPy arrays, and decoding."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hoopscope.llm.word_ids import KnownWords
from hoopscope.llm.workers import worker_state

_SPACE = "\u2581"
_NEVER = np.iinfo(np.int32).max
_WORDS = re.compile(r" +[^ \n]*|[^ \n]+|\n")


class PieceEncoder:
    """Byte-pair SentencePiece models with byte fallback, identity normalisation and a space put before the text.

    No piece joins a word to the space after it, or holds a line break, so
    words are merged on their own, and each different word only once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = library = SentencePieceProcessor(model_file=path)
        self.size = size = library.get_piece_size()
        pieces = {library.id_to_piece(n): n for n in range(size)
                  if not (library.is_control(n) or library.is_unknown(n) or library.is_byte(n))}
        if any("\n" in p or re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces):
            raise ValueError(f"{path} has pieces that reach beyond a word")
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Symbols are piece ids, or size + code point for characters that are no piece.
        self.symbol = np.arange(size, size + 0x110000, dtype=np.int64)
        for piece, n in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = n
        self.symbol[ord(" ")] = self.symbol[ord(_SPACE)]
        _, order = np.unique([-library.get_score(n) for n in range(size)], return_inverse=True)
        known = lambda part: pieces.get(part, size + ord(part) if len(part) == 1 else None)
        pairs = sorted((a * self.span + b, int(order[n]), n) for piece, n in pieces.items() for cut in range(1, len(piece))
                       if (a := known(piece[:cut])) is not None and (b := known(piece[cut:])) is not None)
        self.pairs, self.ranks, self.merged = (np.array(c, np.int64) for c in zip(*pairs))
        self.words = KnownWords(lambda words: map(self._ids, self._merge(words)))
        for probe in ("a  b\n c", " \u00e9\u4e16x ", "Hello, world 12"):
            if np.frombuffer(self.encode([probe])[0], "<u4").tolist() != library.encode(probe, add_bos=True, add_eos=True):
                raise ValueError(f"{path} normalises text in a way not built here")

    @property
    def span(self) -> int:
        return self.size + 0x110000

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of joining each two symbols (``_NEVER`` if they don't join) and the piece they make."""
        wanted = left * self.span + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NEVER), self.merged[at]

    def _merge(self, words: list[str]) -> list[np.ndarray]:
        """Symbols of each word after all merges; in every round all words merge their best pair."""
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        rank = np.full(len(symbols), _NEVER)
        inner = np.nonzero(word[:-1] == word[1:])[0]
        rank[inner] = self._pair(symbols[inner], symbols[inner + 1])[0]
        while len(symbols):
            starts = np.nonzero(np.diff(word, prepend=-1))[0]
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            if (over := best == _NEVER).any():  # compaction: finished words leave
                done.append((word[over], symbols[over]))
                symbols, word, rank, best = (x[~over] for x in (symbols, word, rank, best))
                if not len(symbols):
                    break
            at = np.nonzero(rank == best)[0]
            # Where such pairs overlap, every other one from the left is taken.
            fresh = np.diff(at, prepend=-2) != 1
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            made = self._pair(symbols[at], symbols[at + 1])[1]
            # If a merge makes a pair that is due no later, the word's merges right of it wait for the next round.
            after = np.append(symbols, 0)[at + 2]
            same = np.append(word, -1)[at + 2] == word[at]
            soon = same & (self._pair(made, after)[0] <= best[at])
            before = np.where(np.diff(at, prepend=-3) == 2, np.roll(made, 1), symbols[at - 1])
            same = (at > 0) & (word[at - 1] == word[at])
            soon |= same & (self._pair(before, made)[0] <= best[at])
            limit = np.full(len(words), len(symbols))
            np.minimum.at(limit, word[at[soon]], at[soon])
            chosen = at <= limit[word[at]]
            at, made = at[chosen], made[chosen]
            symbols[at] = made
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            moved = np.cumsum(stay)[at] - 1
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            stale = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
            inner = stale[np.append(word, -1)[stale + 1] == word[stale]]
            rank[stale] = _NEVER
            rank[inner] = self._pair(symbols[inner], symbols[inner + 1])[0]
        if not done:
            return []
        word, symbols = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(word, kind="stable")
        return np.split(symbols[order], np.cumsum(np.bincount(word, minlength=len(words)))[:-1])

    def _ids(self, symbols: np.ndarray) -> bytes:
        if (symbols >= self.size).any():
            symbols = [n for s in symbols.tolist() for n in (
                [s] if s < self.size else [self.byte_ids[b] for b in chr(s - self.size).encode("utf-8", "replace")])]
        return np.asarray(symbols, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each whole text between begin and end id."""
        first, last = (np.array([n], "<u4").tobytes() for n in (self.library.bos_id(), self.library.eos_id()))
        spaced = [f" {t.replace(_SPACE, ' ')}" if t else "" for t in texts]
        return [first + ids + last for ids in self.words.of_texts(spaced, _WORDS.findall)]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids, as the library gives it."""
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder for a model file, loaded once per Python worker."""
    return worker_state(("pieces", path), lambda: PieceEncoder(path))


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the whole text (null: empty) as little-endian 32-bit ids, begin and end included.

    A column ``ids`` is replaced, all others are kept.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(piece_encoder(model).encode(texts.to_pylist()), pa.binary())

    return docs.withColumn("ids", encode(F.col(text)))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of the column ``ids`` (null ids: null)."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        encoder = piece_encoder(model)
        return pa.array([None if r.as_py() is None else encoder.decode(r.as_py()) for r in rows], pa.string())

    return encoded.withColumn("decoded", decode(F.col("ids")))
