"""Token ids of whole texts, encoding every different word once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from hoopscope.llm.workers import worker_state

_PIECE = 1 << 20
_GROUP = 1 << 21
_KNOWN = 800_000
_MARK = "\0"
_GAP = re.compile(r"(?<=\S) (?=\S)")
# Latin letters that normalisation leaves as they are, then ASCII punctuation.
_STEM = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]*)")


def text_pieces(text: str, size: int = _PIECE) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only before a single space between words."""
    at = 0
    while at < len(text):
        cut = _GAP.search(text, at + size) if len(text) - at > size else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for, and lists the fresh ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


class KnownWords:
    """What a function gives for each word, computed once for each different word and joined by text."""

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]):
        self.compute, self.numbers, self.values = compute, _Numbers(), []

    def of_words(self, texts: list[list[str]]) -> list[list[bytes]]:
        """The values of the words of each text."""
        if len(self.values) > _KNOWN:
            self.numbers, self.values = _Numbers(), []
        found = [list(map(self.numbers.__getitem__, words)) for words in texts]
        if self.numbers.fresh:
            self.values += list(self.compute(self.numbers.fresh))
            self.numbers.fresh = []
        return [list(map(self.values.__getitem__, numbers)) for numbers in found]

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """The joined values of the words of each text."""
        return list(map(b"".join, self.of_words(texts)))

    def of_texts(self, texts: list[str], split: Callable[[str], list[str]]) -> list[bytes]:
        """The joined values of whole texts, taken together in groups of bounded size."""
        found: list[list[bytes]] = [[] for _ in texts]
        group, weight = [], 0
        for n, text in enumerate(texts):
            for piece in text_pieces(text):
                group.append((n, split(piece)))
                weight += len(piece)
                if weight > _GROUP:
                    self._add(found, group)
                    group, weight = [], 0
        self._add(found, group)
        return [b"".join(parts) for parts in found]

    def _add(self, found: list[list[bytes]], group: list[tuple[int, list[str]]]) -> None:
        for (n, _), value in zip(group, self.joined([words for _, words in group])):
            found[n].append(value)


class WordEncoder:
    """Encodes as the tokenizers library does, for tokenizers that drop white space between words.

    Such a tokenizer never joins text across white space, so a text's ids are
    those of its words in order.  Each different word is encoded by the library
    once and then looked up.  Letters and the punctuation after them are never
    joined either, so words that differ in case or punctuation share a stem.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._encode(_MARK)[-1]
        if b"".join(self._library(["ab", "1c,", "d", "é's"])) != np.array(self._encode("ab 1c, d\n é's"), "<u4").tobytes():
            raise ValueError(f"{path} does not encode white-space separated words one by one")
        self.stems, self.tails = KnownWords(self._letters), KnownWords(self._library)
        # Stems need no splitting or normalising; the last id of each ends a word.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[n for piece, n in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        probe = ["Stra\u00dfe...", "\u00c9t\u00e9", "a!", "WORDS,", "it's", "x1"]
        if self._words(probe) != self._library(probe):
            raise ValueError(f"{path} does not encode letters and punctuation apart")
        self.known = KnownWords(self._words)

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word: those of its letters and of the punctuation after them, or of the whole word."""
        parts = [found.groups() if (found := _STEM.fullmatch(w)) else ("", w) for w in words]
        stems, = self.stems.of_words([[stem.lower() for stem, _ in parts]])
        tails, = self.tails.of_words([[tail for _, tail in parts]])
        return list(map(bytes.__add__, stems, tails))

    def _letters(self, stems: list[str]) -> list[bytes]:
        """Ids of lower-case runs of letters: one call for all of them, cut after each id that ends a word."""
        ids = np.array(self.plain.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.nonzero(self.ends[ids])[0] + 4).tolist()
        raw, ends = ids.tobytes(), iter(ends)
        at, found = 0, []
        for stem in stems:
            end = next(ends) if stem else at
            found.append(raw[at:end])
            at = end
        return found

    def _library(self, words: list[str]) -> list[bytes]:
        """Ids of each word: one call for all of them, with a mark between the words."""
        if any(_MARK in w for w in words):
            return [np.array(self._encode(w), "<u4").tobytes() for w in words]
        ids = np.array(self._encode(f" {_MARK} ".join([*words, ""])), "<u4")
        ends = (4 * np.nonzero(ids == self.mark)[0]).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each whole text; none for null or empty text."""
        return self.known.of_texts([t or "" for t in texts],
                                   lambda piece: piece.replace("\n", " ").replace("\t", " ").split(" "))


def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, loaded once per Python worker."""
    return worker_state(("words", path), lambda: WordEncoder(path))
