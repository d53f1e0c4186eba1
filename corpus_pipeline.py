"""From raw documents to mixed, encoded training data.

Each stage takes the documents that the one before it kept, and all but the last
return them with the columns of the table ``documents``. ``run`` stores every
stage's result as Parquet in the shared folder and reads it back, so a lost executor
costs a task and a stopped run can be looked into.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.byte_pairs import decode_ids, encode_texts
from cohortscope.llm.jobs import rank_file
from cohortscope.llm.line_dedup import dedup_lines
from cohortscope.llm.mixing import mix_sources
from cohortscope.llm.ngram_join import similar_documents
from cohortscope.llm.quality import select_quality
from cohortscope.session import work_path


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that resemble those labelled good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return select_quality(docs, labels).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages of lines that occur earlier, and documents that consist of such."""
    cleaned = dedup_lines(docs).where(F.expr("lines_removed = 0") | F.col("text").rlike(r"\S"))
    changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    groups = similar_documents(docs, words=5, percent=80)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the documents in the order of a mix that lifts small sources."""
    return mix_sources(docs).orderBy("mix_slot", "mix_offset").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, whether they decode to its text, and its place in the mix.

    Files are not read back in the order of their rows, so the place is worked out here,
    from ids and volumes as in ``mix``; order by ``mix_slot`` and ``mix_offset`` to read the mix.
    """
    path = rank_file()
    placed = mix_sources(docs.select("doc_id", "source", "text")).drop("mix_source", "mix_block")
    coded = decode_ids(encode_texts(placed, path), path)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
                        (F.col("decoded") == text).alias("decodes"), "mix_slot", "mix_offset")


STAGES = [
    ("select good documents", select_good),
    ("drop repeated lines", drop_repeated_lines),
    ("keep one of each group of near copies", keep_one_of_each_group),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` of the data folder; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
