from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == kept.count() and packed.where("offset = 0").count() > 0


def test_unlabelled_documents_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    # Made-up texts: none, one without a letter, and one with a single letter.
    odd = docs.limit(1).withColumn("text", F.explode(F.array(F.lit(None), F.lit("12 + 34 = 46\n"), F.lit("12\n\u0436")))).select(*docs.columns)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(odd), small)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() + 1 > 1
