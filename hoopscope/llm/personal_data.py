"""Personal data in texts: fixed patterns, and a linear-chain conditional random field for what they miss."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ["O", *[f"{part}-{kind}" for kind in KINDS for part in "BI"]]
Span = tuple[str, int, int]

# Fixed patterns --------------------------------------------------------------

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A number that matches from within also matches from its first digit, so only first digits are tried.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_IN_NUMBER = re.compile("[+ ().-]+")


def _emails(text: str) -> list[Span]:
    """Leftmost addresses: from each ``@`` back to where the name starts, then on over the domain."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, free))
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_sound(kind: str, text: str) -> bool:
    """Whether a piece of text can be what it looks like: parts of an address, digits of a number."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = _IP.fullmatch(text)
        return bool(parts) and all(int(p.lstrip("0")[:4] or 0) <= 255 for p in parts.groups())
    digits = _NOT_IN_NUMBER.sub("", text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and digits.isdigit() and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and digits.isdigit()


def pattern_spans(text: str) -> list[Span]:
    """Spans of each kind by its pattern, leftmost first and never overlapping within a kind.

    What matches a pattern but is not sound is dropped, and the search goes
    on behind it.
    """
    found = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_sound(kind, m[0])]
    return found


# Conditional random field ------------------------------------------------------

_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
_AROUND = (-2, -1, 0, 1, 2)


def word_shape(token: str, words: frozenset[str]) -> str:
    """A known word in lower case, the case of other letters, the number of digits, or the character itself."""
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        return token.lower() if token.lower() in words else "X" if token[0].isupper() else "x"
    return token


class Tagger:
    """Labels the tokens of short texts; ``shapes`` numbers word shapes, 0 stands for unseen ones and the edges."""

    def __init__(self, words: frozenset[str], shapes: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.words, self.shapes, self.emit, self.move = words, shapes, emit, move
        self._met: dict[str, tuple[int, int]] = {}

    def _shape_numbers(self, token: str) -> tuple[int, int]:
        """Shape numbers of a token directly behind another one, and of one that stands apart."""
        found = self._met.get(token)
        if found is None:
            if len(self._met) >= 100_000:
                self._met.clear()
            shape = word_shape(token, self.words)
            found = self._met[token] = (self.shapes.get(shape, 0), self.shapes.get(f" {shape}", 0))
        return found

    def numbers(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Places of the tokens, and the shape numbers of each token and its neighbours."""
        places = [m.span() for m in _TOKEN.finditer(text)]
        pad, last, shapes = [0, 0], -1, []
        for a, b in places:
            shapes.append(self._shape_numbers(text[a:b])[a != last])
            last = b
        padded = np.array(pad + shapes + pad)
        return places, np.stack([padded[2 + k:len(padded) - 2 + k] for k in _AROUND], axis=1)

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        """Score of every label for each token, given the shapes around it."""
        return self.emit[np.arange(len(_AROUND)), numbers].sum(axis=-2)

    def decode(self, texts: list[str]) -> list[list[Span]]:
        """Spans of the most likely labels of each text: Viterbi over all texts of similar length together."""
        read = [self.numbers(t) for t in texts]
        found: list[list[Span]] = [[] for _ in texts]
        order = sorted((n for n, (places, _) in enumerate(read) if places), key=lambda n: len(read[n][0]))
        for at in range(0, len(order), 1024):
            group = order[at:at + 1024]
            sizes = np.array([len(read[n][0]) for n in group])
            numbers = np.zeros((len(group), sizes.max(), len(_AROUND)), int)
            for row, n in enumerate(group):
                numbers[row, :sizes[row]] = read[n][1]
            score, back = self.scores(numbers), np.zeros((sizes.max(), len(group), len(LABELS)), int)
            best = score[:, 0] + self.move[0]
            for t in range(1, sizes.max()):
                paths = best[:, :, None] + self.move[1:]
                back[t] = paths.argmax(axis=1)
                best = np.where((t < sizes)[:, None], paths.max(axis=1) + score[:, t], best)
            labels = np.zeros(numbers.shape[:2], int)
            current = best.argmax(axis=1)
            for t in range(sizes.max() - 1, -1, -1):
                labels[:, t] = np.where(t < sizes, current, 0)
                current = np.where(t < sizes, back[t][np.arange(len(group)), current], current)
            for row, n in enumerate(group):
                found[n] = _spans(read[n][0], labels[row])
        return found


def _spans(places: list[tuple[int, int]], labels: Iterable[int]) -> list[Span]:
    found: list[Span] = []
    for (a, b), label in zip(places, labels):
        part, _, kind = LABELS[label].partition("-")
        if part == "B":
            found.append((kind, a, b))
        elif part == "I" and found:
            found[-1] = (kind, found[-1][1], b)
    return found


def _chances(score: np.ndarray, real: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label of each token, and the expected number of moves between labels, by forward and backward sums."""
    first, steps = np.exp(move[0]), np.exp(move[1:])
    weight = np.exp(score - score.max(axis=2, keepdims=True))
    ahead, behind, share = np.zeros_like(weight), np.ones_like(weight), np.ones((*real.shape, 1))
    for t in range(score.shape[1]):
        now = weight[:, t] * (ahead[:, t - 1] @ steps if t else first)
        share[:, t] = np.where(real[:, t, None], now.sum(axis=1, keepdims=True), 1)
        ahead[:, t] = np.where(real[:, t, None], now / share[:, t], ahead[:, t - 1])
    moves = np.zeros_like(steps)
    for t in range(score.shape[1] - 1, 0, -1):
        now = np.where(real[:, t, None], weight[:, t] * behind[:, t] / share[:, t], 0)
        behind[:, t - 1] = np.where(real[:, t, None], now @ steps.T, 1)
        moves += steps * (ahead[:, t - 1].T @ now)
    return ahead * behind, moves


def train_tagger(labelled: DataFrame, text: str = "text", spans: str = "spans", known: int = 4, rounds: int = 100) -> Tagger:
    """Fit a tagger on a small table of short texts with their spans (``kind``, ``start``, ``end``).

    The table is collected, so it must be small.  Words that occur ``known``
    times or more are told apart, all others only by their case.  The
    likelihood of the labels is raised by adaptive gradient steps over all
    texts at once.  Null texts are ignored, null spans count as none.
    """
    rows = sorted((r[0], sorted((s[0], s[1], s[2]) for s in r[1] or [])) for r in labelled.select(text, spans).collect() if r[0])
    seen: dict[str, int] = {}
    for body, _ in rows:
        for token in set(_TOKEN.findall(body.lower())):
            seen[token] = seen.get(token, 0) + 1
    words = frozenset(t for t, n in seen.items() if n >= known and t.isalpha())
    shapes: dict[str, int] = {}
    for body, _ in rows:
        for token in _TOKEN.findall(body):
            for shape in (word_shape(token, words), f" {word_shape(token, words)}"):
                shapes.setdefault(shape, len(shapes) + 1)
    # A label within a span follows only labels of the same kind.
    barred = np.zeros((len(LABELS) + 1, len(LABELS)))
    for k in range(2, len(LABELS), 2):
        barred[:, k] = -1e4
        barred[[k, k + 1], k] = 0
    weights = [np.zeros((len(_AROUND), len(shapes) + 1, len(LABELS))), np.zeros(barred.shape)]
    tagger = Tagger(words, shapes, weights[0], barred)
    read = [tagger.numbers(body) for body, _ in rows]
    size = max((len(places) for places, _ in read), default=0)
    if not size:
        return tagger
    numbers, real = np.zeros((len(rows), size, len(_AROUND)), int), np.zeros((len(rows), size), bool)
    truth = np.zeros((len(rows), size), int)
    for n, ((places, shape), (_, marked)) in enumerate(zip(read, rows)):
        numbers[n, :len(places)], real[n, :len(places)] = shape, True
        for kind, start, end in marked:
            inside = [t for t, (a, b) in enumerate(places) if a >= start and b <= end]
            truth[n, inside] = LABELS.index(f"I-{kind}")
            truth[n, inside[:1]] = LABELS.index(f"B-{kind}")
    hot = np.identity(len(LABELS))[truth]
    true_moves = np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:] * real[:, 1:, None])
    momentum, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        tagger.emit = weights[0]
        chance, moves = _chances(tagger.scores(numbers), real, weights[1] + barred)
        off = (hot - chance) * real[:, :, None]
        slopes = [np.zeros_like(weights[0]), np.vstack([off[:, 0].sum(axis=0), true_moves - moves])]
        for k in range(len(_AROUND)):
            np.add.at(slopes[0][k], numbers[:, :, k].ravel(), off.reshape(-1, len(LABELS)))
        for k, slope in enumerate(slopes):
            slope = slope - 0.1 * weights[k]
            momentum[k] = 0.9 * momentum[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope ** 2
            weights[k] = weights[k] + 0.2 * (momentum[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return Tagger(words, shapes, weights[0], weights[1] + barred)


# All names, addresses and numbers below are made up: how people write them, and figures that only look like them.
_FRAMES = ("{}", "{}.", "Call {} today", "tel. {}", "Telefon: {}", "teléfono {} o", "card {} expires", "la carte {} est", "from {} to",
           "write to {} please", "escribe a {} hoy", "host {} is", "der {} und", "{} {}", "of {} {} and", "{}, {}", "{} {} {}")
_FORMATS = {
    "phone": ("+# (###) ###-####", "+## ### ######", "+##-###-###-####", "+## # ## ## ## ##"),
    "ip": ("##.##.#.##", "1##.1#.1##.2#", "1##.1##.1##.1##", "#.#.1##.##"),
    "card": ("################", "#### #### #### ####", "####-####-####-####", "###############"),
    "email": ("anna.#@mail#.example.com", "bea (at) example (dot) com", "carl at example dot org", "dora [at] mail [dot] example [dot] net",
              "eva##@example.com"),
    "": ("the", "in ####", "##.##.####", "#,### people", "#.## per cent", "item ####-##", "## to ##", "at the dot", "the dot com years",
         "#### ####", "version #.#", "page ###"),
}


def example_texts(count: int = 400, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Made-up short texts with the spans of the personal data in them, to train a tagger on."""
    rng = random.Random(seed)
    found = []
    for _ in range(count):
        text, spans = "", []
        parts = rng.choice(_FRAMES).split("{}")
        for n, part in enumerate(parts):
            text += part
            if n < len(parts) - 1:
                kind = rng.choice(list(_FORMATS))
                value = re.sub("#", lambda _: str(rng.randrange(10)), rng.choice(_FORMATS[kind]))
                if kind:
                    spans.append((kind, len(text), len(text) + len(value)))
                text += value
        found.append((text, spans))
    return found


# Texts are tagged in stretches of this length, each with a margin longer than any span on both sides.
_STRETCH, _MARGIN = 400, 80


def _stretches(text: str) -> list[tuple[int, int]]:
    """Consecutive stretches that cover the whole text, cut behind a space where there is one."""
    found, start = [], 0
    while start < len(text):
        end = start + _STRETCH
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        found.append((start, min(end, len(text))))
        start = end
    return found


# An address as written or spelt out: a name, "at", and a domain whose parts are joined by "dot" or a full stop.
_SPELT = re.compile(r"[\w.%+-](?:\s?[(\[]\s?at\s?[)\]]\s?|\s+at\s+|\s?@\s?)[\w-]+(?:(?:\s?[(\[]\s?dot\s?[)\]]\s?|\s+dot\s+|\.)[\w-]+)+", re.I)
_LEAST_DIGITS = re.compile(r"(?:[0-9][^0-9]*+){9}")


def _is_kept(kind: str, text: str) -> bool:
    """Whether a span of the tagger counts: it is sound, and an address names a domain."""
    return is_sound(kind, text) and (kind != "email" or bool(_SPELT.search(text)))


def _can_hold_spans(text: str) -> bool:
    """Whether any part of a text could be kept, whatever its labels: all others need no labels."""
    return bool(_LEAST_DIGITS.search(text) or _IP.search(text) or _SPELT.search(text))


def find_spans(texts: list[str | None], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text, by kind and place, with whether a pattern found them.

    Every text is gone through from end to end, and the tagger labels each
    stretch that can hold anything sound, so nothing is lost against labelling
    all of it.  Its spans are added where they are sound and touch no other.
    """
    stretches = [(n, a, b) for n, text in enumerate(texts) for a, b in _stretches(text or "")
                 if _can_hold_spans(text[max(a - _MARGIN, 0):b + _MARGIN])]
    more: dict[int, list[Span]] = {}
    tagged = tagger.decode([texts[n][max(a - _MARGIN, 0):b + _MARGIN] for n, a, b in stretches])
    for (n, a, b), spans in zip(stretches, tagged):
        shift = max(a - _MARGIN, 0)
        # What starts in a margin belongs to the neighbouring stretch.
        own = [(kind, shift + start, shift + end) for kind, start, end in spans if a <= shift + start < b]
        if own:
            more.setdefault(n, []).extend(own)
    found = []
    for n, text in enumerate(texts):
        base = pattern_spans(text or "")
        added = [s for s in more.get(n, []) if _is_kept(s[0], text[s[1]:s[2]])]
        if added:
            taken = bytearray(len(text))
            for _, a, b in base:
                taken[a:b] = b"\1" * (b - a)
            free = []
            for kind, a, b in added:
                if 1 not in taken[a:b]:
                    free.append((kind, a, b))
                    taken[a:b] = b"\1" * (b - a)
            added = free
        spans = [(*s, True) for s in base] + [(*s, False) for s in added]
        found.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return found


def personal_data(text: Column, tagger: Tagger) -> Column:
    """Personal data in each whole text: an array of ``kind``, ``start``, ``end`` and ``by_pattern``.

    Places are code points, ``end`` is exclusive.  Spans are ordered by kind
    (as in ``KINDS``), then place.  Null and empty texts have none.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 512):
            found += find_spans(texts[at:at + 512].to_pylist(), tagger)
        return pa.array([[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in spans] for spans in found],
                        pa.list_(pa.struct(fields)))

    return find(text)
