"""One function for each operator over the tables of a data folder.

``documents`` holds texts, ``labels`` quality labels of some of them, ``pages`` raw
web pages and ``embeddings`` vectors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_pairs import decode_ids, encode_texts
from .embedding_dedup import near_duplicates
from .html_text import extract_text
from .line_dedup import dedup_lines
from .mixing import mix_sources
from .ngram_join import similar_documents
from .phrase_mining import mine_phrases
from .quality import select_quality
from .sharding import shard
from .substring_dedup import remove_repeats
from .topk_search import top_matches
from .url_filter import judge_urls

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Which hosts and paths are allowed or blocked; the longest fitting rule counts.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The byte-pair vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
    return mix_sources(docs, size=F.col("chars"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of lines that occur earlier."""
    return dedup_lines(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = rank_file(tokenizer_dir)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, path).select("doc_id", "ids"), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and log weights of the documents selected for quality."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return select_quality(docs, _table(spark, data_dir, "labels")).select("doc_id", "log_weight")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, of bounded size."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    return shard(docs, size=F.col("bytes"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes from earlier ones."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors."""
    return near_duplicates(_table(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal word 4-grams."""
    return similar_documents(_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's URL is allowed or blocked."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that stick together most."""
    return mine_phrases(_table(spark, data_dir, "documents"))
