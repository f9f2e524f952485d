import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from hoopscope.llm import packing, queries, sentencepieces, token_counts, token_files
from hoopscope.llm.word_ids import word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id bigint, text string, ids string, length int"


def made_up_texts(n=300):
    """Random mixtures that stress word borders, special strings and rare characters."""
    rng = random.Random(4)
    parts = ["the", "er", "  ", " ", "\n", "\t", "'re", "'s", "12", "<|endoftext|>", "▁", "é", "世", "☃", "\x1c", "\xa0", "\0", "TH", "--", "."]
    return [None, "", " ", "a" * 300, " " * 50] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows(spark):
    texts = made_up_texts() + ["long text " * 150_000, "same"] + ["same"] * 40
    docs = spark.createDataFrame([(None if n % 50 == 7 else n // 2, t, "x", 1) for n, t in enumerate(texts)], SCHEMA)
    return docs.repartition(5).cache()


def test_counts_of_every_prefix_equal_the_library():
    counter, library = token_counts.PrefixCounter(BYTES), Tokenizer.from_file(BYTES)
    for text in made_up_texts():
        prefixes = [(text or "")[:n] for n in range(len(text or "") + 1)]
        want = [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]
        assert counter.counts(text).tolist() == want
        steps = counter.steps(text)
        assert token_counts.tokens_of_prefix(steps, len(prefixes) // 2) == want[len(prefixes) // 2]
        assert token_counts.longest_prefix(steps, 5) == max(n for n, c in enumerate(want) if c <= 5)


def test_pieces_equal_the_library(rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = sentencepieces.decode_pieces(sentencepieces.encode_pieces(rows, PIECES), PIECES).collect()
    for row in found:
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.decoded == library.decode(want)


def check_packing(pieces, documents, size):
    """Every token of every document once, sequences without gaps; returns the number of sequences."""
    by_sequence, parts = {}, []
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length > 0
        parts.append((p.doc_id, p.start, bytes(p.ids)))
    for found in by_sequence.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= size
    whole, current = [], {}
    for doc_id, start, ids in sorted(parts, key=lambda x: x[1]):
        for n, have in enumerate(current.setdefault(doc_id, [])):
            if len(have) == 4 * start and any((have + ids) == d[:len(have + ids)] for i, d in documents if i == doc_id):
                current[doc_id][n] = have + ids
                break
        else:
            assert start == 0
            current[doc_id].append(ids)
    whole = sorted((str(i), d) for i, have in current.items() for d in have)
    assert whole == sorted((str(i), d) for i, d in documents)
    return len(by_sequence)


def test_packing_keeps_every_token_with_little_padding(spark, rows):
    library = Tokenizer.from_file(WORDS)
    rows = rows.where("doc_id is not null").dropDuplicates(["doc_id"])
    documents = [(r.doc_id, np.array(library.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                 for r in rows.collect()]
    pieces = packing.pack_documents(rows, WORDS, size=64, windows=3, least=4).collect()
    used = check_packing(pieces, documents, 64)
    assert used * 64 <= 1.05 * sum(len(d) // 4 for _, d in documents) + 64
    assert packing.pack_documents(rows.limit(0), WORDS).count() == 0


def test_token_files_round_trip(spark, rows, tmp_path):
    library = Tokenizer.from_file(WORDS)
    token_files.write_token_files(rows, str(tmp_path / "ids"), WORDS)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: -1 if i is None else i)
    want = [(str(r.doc_id), np.array(library.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
            for r in rows.collect()]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted(want)
    token_files.write_token_files(rows.limit(0), str(tmp_path / "none"), WORDS)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_queries_on_stored_and_odd_tables(spark, small, odd):
    library = Tokenizer.from_file(WORDS)
    for folder in (small, odd):
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        n = spark.read.parquet(f"{folder}/documents.parquet").count()
        for row in queries.token_file_contents(spark, folder).collect():
            if len(docs) == n:
                ids = library.encode(docs[row.doc_id] or "", add_special_tokens=False).ids + [2]
                assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and row.n_tokens == len(ids)
        assert queries.sentencepiece_digests(spark, folder).count() == n
        counted = queries.token_counts_of_documents(spark, folder).collect()
        assert len(counted) == n and all(r.over_limit == (r.n_tokens > 512) for r in counted)
        packed = queries.packed_documents(spark, folder)
        assert packed.where("start = 0").count() == n


@given(st.lists(st.text(st.sampled_from("aZsétßÅİΣ'.,!<|>/w1 \n\t́µ×K"), max_size=30), max_size=6))
@settings(max_examples=300, deadline=None)
def test_words_have_the_ids_of_the_library(texts):
    encoder = word_encoder(WORDS)
    texts += ["<|endoftext|> ended<|endoftext|>", "it's IT'S it'", "Straße... ÉTÉ"]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535], [65536, 1, 1 << 24, (1 << 32) - 1, 300]])
def test_packed_values_come_back_in_as_few_bytes_as_they_need(values):
    control, data = token_files.pack_values(np.array(values, "<u4"))
    assert len(control) == -(-len(values) // 4)
    assert len(data) == sum(max(1, -(-v.bit_length() // 8)) for v in values)
    assert token_files.unpack_values(control, data, len(values)).tolist() == values
