import os

from pyspark.sql import functions as F

from hoopscope.llm import language, queries


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.language_of_documents(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "n_chars")
    right = (found.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*"), F.min("score"), F.max("score")).first())
    assert right[1] > 150 and right[0] > 0.95 and 0 <= right[2] <= right[3] <= 1
    assert found.count() == docs.count()


def test_odd_rows(spark):
    # Made-up sentences.
    rows = [(1, "The cat sat on the mat with the other cats", "en", 0.5), (2, "Der Hund und die Katze sind nicht hier", "de", None),
            (3, None, "en", 1.0), (4, "12 + 34 = 46", "de", 1.0), (5, "", None, 1.0), (6, "Hund über Katze nicht " * 100_000, None, 2.0),
            (1, "The cat sat on the mat with the other cats", "en", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")
    model = language.train_language_model(docs)
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "de"]
    assert found[3].score == 0 and list(found[1].__fields__) == ["doc_id", "text", "lang", "lang_pred", "score"]
    empty = language.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, empty).collect()} == {"und"}


def test_query_on_odd_tables(spark, odd):
    assert queries.language_of_documents(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_model_is_sent_as_plain_values(monkeypatch, spark):
    """Executors may lack this package, so no broadcast may name a class of it."""
    import pickle
    sent = []
    context = type(spark.sparkContext)
    original = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: sent.append(pickle.dumps(value)) or original(self, value))
    rows = spark.createDataFrame([("der und die", "de"), ("the and of", "en")], "text string, lang string")
    language.identify_language(rows, language.train_language_model(rows)).collect()
    assert sent and not any(b"hoopscope" in value for value in sent)
