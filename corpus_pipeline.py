"""From raw documents to training sequences: the stages of a text corpus in their order.

Each stage takes the session, what the stage before it kept, and the folder of
stored tables, and returns a DataFrame.  ``run`` stores every result before
the next stage reads it, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hoopscope.llm import language, queries, repeats, simhash
from hoopscope.llm.storage import stored
from hoopscope.sources.tables import read_table

PASSAGE = 200  # bytes from which a string that occurs elsewhere is removed


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go.

    Without labelled documents to learn from, no language can be told, and all
    documents with a letter stay.
    """
    model = language.train_language_model(queries.training_rows(docs))
    if not model.members:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify_language(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Null texts and texts without words are copies of each other.  Of equal ids
    any one row stays; a null id stays only where its group has no other.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur elsewhere; null texts stay null.

    Fifty words of prose take more than ``PASSAGE`` bytes in all but a few cases.
    """
    return (repeats.remove_repeats(docs, PASSAGE).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with its token ids.

    Null texts count as empty; null and repeated ids are kept as they are.
    """
    return queries.packed(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
