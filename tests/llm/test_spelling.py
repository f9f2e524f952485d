import random
from collections import Counter, defaultdict

import pytest

from hoopscope.llm import spelling


def _near(a, b):
    """Whether one insertion, deletion or replacement turns a into b, by trying them all."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts, times=5):
    # Near words have a string in common that is one of them or lacks one letter of one of them.
    less = {w: {w, *(w[:i] + w[i + 1:] for i in range(len(w)))} for w in counts}
    holders = defaultdict(list)
    for word, strings in less.items():
        for string in strings:
            holders[string].append(word)
    found = {}
    for word, n in counts.items():
        near = [w for w in {w for string in less[word] for w in holders[string]} if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= times * n else None, n, len(near))
    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {w: (form, root(w), n, near, counts[form] if form else None) for w, (form, n, near) in found.items()}


def _rows(table):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()}


def made_up_words(rng):
    """Random words, edited copies of them, and words of extreme length."""
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(250)}
    for word in sorted(words)[:120]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "yz"[at % 2] + word[at + 1:]}
    return (words | {"q" * 3000, "q" * 2999, "q" * 1500 + "r" + "q" * 1499, "\U0001f600ab", "\U0001f600ac"}) - {""}


@pytest.mark.parametrize("block,tile", [(4096, 256), (16, 7)])
def test_forms_equal_comparing_every_pair(spark, monkeypatch, block, tile):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "_TILE", tile)
    rng = random.Random(block)
    counts = {w: 5 ** rng.randint(0, 6) for w in sorted(made_up_words(rng))}
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n bigint")
    assert _rows(spelling.spelling_variants(words)) == _expected(counts)


def test_counted_words(spark):
    # Made-up texts: none, no letters, letters beyond A-Z, and a long one.
    texts = [None, "", "12 34", "Straße STRASSE straße, Éclair_éclair", "Planet planets PLANET " * 60_000, "planeté"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts = Counter({"planet": 120_000, "planets": 60_000, "straße": 2, "strasse": 1, "Éclair": 1, "éclair": 1, "planeté": 1})
    assert {r.word: r.n for r in spelling.count_words(docs, often=1).collect()} == counts
    assert {r.word for r in spelling.count_words(docs).collect()} == {"planet", "planets"}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0


def test_stored_documents(spark, small, odd):
    for folder in (small, odd):
        words = spelling.count_words(spark.read.parquet(f"{folder}/documents.parquet"))
        counts = {r.word: r.n for r in words.collect()}
        assert counts and _rows(spelling.spelling_variants(words)) == _expected(counts)
