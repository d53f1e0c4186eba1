"""The corpus pipeline over the small tables: what each stage keeps."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cohortscope.llm.mixing import mix_sources


def test_stages_keep_columns_and_encode_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        now = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert now <= ids and len(now) > 0.6 * len(ids)
        ids = now
    coded = corpus_pipeline.run(spark, small_dir)
    rows = coded.select("doc_id", "decodes", "n_tokens").collect()
    assert {r["doc_id"] for r in rows} == ids
    assert all(r["decodes"] for r in rows)


def test_the_mix_can_be_read_from_encoded_documents(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"),
                                   F.when(F.col("id") % 10 == 0, "a").otherwise("b").alias("source"))
    mixed = [r["doc_id"] for r in mix_sources(docs).orderBy("mix_slot", "mix_offset").collect()]
    coded = corpus_pipeline.encode(spark, docs.repartition(7), "").select("doc_id", "mix_slot", "mix_offset")
    assert [r["doc_id"] for r in coded.orderBy("mix_slot", "mix_offset").collect()] == mixed
