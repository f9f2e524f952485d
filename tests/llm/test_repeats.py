import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from hoopscope.llm import queries, repeats

SCHEMA = "doc_id bigint, text string, kept_sha256 string"


def plain(texts, length):
    """(bytes, removed, runs, digest) of each text, from counting every window."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        found.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return found


def made_up_texts(rng):
    """Random text with shared passages, edited copies, exact copies and repeated runs."""
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(rng.randint(25, 90)) for _ in range(5)]
    texts = [None, "", "short", "a" * 700, "ab" * 300, "x" * 130, prose(200)]
    for _ in range(60):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 3)
            parts += [passage[cut:], prose(rng.randint(0, 30))]
        texts.append("".join(parts))
    for _ in range(25):
        copy = list(rng.choice(texts[7:]) or "z")
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice("xyzé")
        texts.append("".join(copy))
    return texts + [texts[8]] * 3


@pytest.mark.parametrize("group", [512, 2])
def test_removed_bytes_equal_counting_every_window(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "_GROUP", group)
    texts = made_up_texts(random.Random(group))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, 180).collect()}
    got = [(found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) for i in range(len(texts))]
    assert got == plain(texts, 180)
    assert found[0].text is None and found[2].text == "short"
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    clashing = docs.limit(9).selectExpr("text", "doc_id as key", "'mine' as kept", "1 as `doc`", "2 as `has.text`")
    rows = repeats.remove_repeats(clashing, 180)
    assert rows.columns[:5] == clashing.columns and {tuple(r)[2:5] for r in rows.collect()} == {("mine", 1, 2)}


def test_query_on_stored_and_odd_tables(spark, small, odd):
    for folder in (small, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = queries.repeated_bytes_removed(spark, folder).collect()
        want = plain([d.text for d in docs], 400)
        assert sorted(map(str, ((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found))) == sorted(
            map(str, ((d.doc_id, *w) for d, w in zip(docs, want))))
