import hashlib
import random
import re

import pytest

from hoopscope.llm import personal_data as pd_
from hoopscope.llm import queries

# The patterns as they are meant, tried from every place of a text.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for n, d in enumerate(reversed(digits)):
        d = int(d) * (1 + n % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


def test_patterns_equal_trying_every_place():
    rng = random.Random(1)
    for alphabet in ("ab@.", "a@.-_%é", "0129.", "12 -", "+12 ().-", "5+@. a1"):
        for _ in range(1500):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
            assert pd_.pattern_spans(text) == _plain_spans(text), text


@pytest.fixture(scope="module")
def tagger(spark):
    examples = spark.createDataFrame([*pd_.example_texts(), (None, None), ("", None)],
                                     "text string, spans array<struct<kind:string,start:int,end:int>>")
    return pd_.train_tagger(examples)


def test_held_out_examples(tagger):
    held_out = pd_.example_texts(300, seed=8)
    found = tagger.decode([text for text, _ in held_out])
    right = sum(sorted(a) == sorted(b) for a, (_, b) in zip(found, held_out))
    assert right >= 0.9 * len(held_out)


def test_spans_that_patterns_miss(tagger):
    # All numbers and addresses are made up for the test.
    text = "of the +1 (826) 555-4081 190.137.223.204 and 7536784127813050 4845168114407329 to"
    found = pd_.find_spans([text, None, "", "12 34 " * 50_000, "a" * 300_000, "token 5a8a7d42ab 1234567812345678 x"], tagger)
    assert [(kind, text[a:b], base) for kind, a, b, base in found[0]] == [
        ("ip", "190.137.223.204", True), ("card", "7536784127813050", False), ("card", "4845168114407329", False),
        ("phone", "+1 (826) 555-4081", False)]
    assert found[1:3] == [[], []] and found[4:] == [[], []]
    assert tagger.decode(["", " "]) == [[], []]


def test_whole_texts_are_gone_through():
    class Marker:
        """Marks every made-up spelt-out address."""
        def decode(self, texts):
            return [[("email", *m.span()) for m in re.finditer(r"\bme@?[0-9]+ ?(?:at|@) home\.example", text)] for text in texts]

    wanted = [f"me{n} {'@' if n % 2 else 'at'} home.example" for n in range(400)]
    text = " ".join(f"plain words {'x' * (n % 50)} {address}" for n, address in enumerate(wanted)) + " " + "y" * 2000
    (found,) = pd_.find_spans([text], Marker())
    assert [text[a:b] for _, a, b, _ in found] == wanted


def test_unlabelled_stretches_hold_nothing(tagger, monkeypatch):
    texts = [" ".join(text for text, _ in pd_.example_texts(60, seed)) for seed in range(20, 40)]
    found = pd_.find_spans(texts, tagger)
    monkeypatch.setattr(pd_, "_can_hold_spans", lambda text: True)
    assert found == pd_.find_spans(texts, tagger) and any(not s[3] for spans in found for s in spans)


def test_empty_training_table(spark):
    nothing = pd_.train_tagger(spark.createDataFrame([], "text string, spans array<struct<kind:string,start:int,end:int>>"))
    assert pd_.find_spans(["mail a@b.example now"], nothing) == [[("email", 5, 16, True)]]


def test_query_on_stored_and_odd_tables(spark, small, odd):
    for folder in (small, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = queries.personal_data_of_documents(spark, folder).collect()
        want = []
        for d in docs:
            spans = _plain_spans(d.text)
            listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
            want.append((d.doc_id, *[sum(s[0] == kind for s in spans) for kind in PLAIN], hashlib.sha256(listed.encode()).hexdigest()))
        assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, want))
        assert any(r.spans for r in found)
