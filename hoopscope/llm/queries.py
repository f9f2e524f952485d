"""Corpus queries over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame with one row per document, piece, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hoopscope.llm import (language, near_vectors, neighbours, packing, personal_data, repeats, sentencepieces, simhash,
                           token_counts, token_files, url_rules, whitening)
from hoopscope.llm.storage import stored
from hoopscope.session import run_dir
from hoopscope.sources.tables import read_table


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame) -> DataFrame:
    """The labelled documents that language models learn from: three quarters of the ids."""
    return docs.where(~_held_out() & F.col("doc_id").isNotNull())


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(training_rows(docs))
    return (language.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", _held_out().alias("held_out"), "lang_pred", "score"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    prints = stored(simhash.with_fingerprint(docs).drop("text"), "fingerprints")
    return simhash.near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: token count and digests of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = _tokenizer("piece_bpe_32k.model")
    coded = sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, model), model)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents in sequences of 2048 tokens, one row per piece with its token ids."""
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packed(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to token files and read back: position, length and checksum of each."""
    path = f"{run_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, whether it exceeds 512 tokens, and how many characters fit into them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), 512)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fit_chars")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of cosine 0.98 or more among embeddings of equal label, and their components."""
    return near_vectors.near_vector_groups(read_table(spark, folder, "embeddings"))


# Which sites and sections a crawl takes (host, then path); the longest fitting rule decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``verdict`` of the labelled pages: ``block`` for toxic or poor ones, ``allow`` for those known to be neither."""
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    # Of several labels of a page the strictest counts; "block" is the greater word.
    verdicts = (labels.groupBy(F.col("doc_id").alias("page_id"))
                .agg(F.max(F.when(bad, "block").when(~bad, "allow")).alias("verdict")))
    return pages.select("page_id", "url").join(verdicts, "page_id").select("url", "verdict")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page address: by the written rules, elsewhere by rules mined from the labelled pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES, labelled_urls(pages, read_table(spark, folder, "labels")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, each scaled to unit variance."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def _span_list(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind the patterns find, and all spans."""
    examples = spark.createDataFrame(personal_data.example_texts(), "text string, spans array<struct<kind:string,start:int,end:int>>")
    tagger = personal_data.train_tagger(examples)
    found = read_table(spark, folder, "documents").select("doc_id", personal_data.personal_data(F.col("text"), tagger).alias("found"))
    base = F.filter("found", lambda s: s["by_pattern"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("found")).alias("spans"))
