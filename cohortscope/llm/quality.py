"""Selecting documents of good quality by importance resampling.

Two generative models over hashed n-grams (single words and pairs) are fitted: one
to a sample of documents labelled good, one to all documents. A document's log
weight is how much likelier the first makes it than the second. Adding Gumbel
noise to the log weights and taking the highest ``k`` draws ``k`` documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .lineage import checkpointed
from .word_hashes import WORDS_AND_MARKS, bounded, mixed, word_hashes

BUCKETS = 10_000
LABELLED_ROWS = 20_000
TEMPERATURE = 0.25
SEED = 11
_BINS = 4096


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and pair of words, and the row it comes from.

    Pairs that repeat one word share a bucket, whatever the word.
    """
    words, first = word_hashes(texts, WORDS_AND_MARKS)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), mixed(words[:-1] * np.uint64(3) + words[1:]))
    within = row[1:] == row[:-1]
    grams = np.concatenate([words, pairs[within]]) % np.uint64(buckets)
    return grams.astype(np.int64), np.concatenate([row, row[1:][within]])


def labelled_sample(labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "quality",
                    rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, drawn by the hash of the id: ``id`` and ``good``."""
    return (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).distinct()
            .orderBy(F.xxhash64(F.lit(SEED), "id"), "good").limit(rows))


def fit_log_ratio(docs: DataFrame, sample: DataFrame, *, id_col: str = "doc_id",
                  text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """For each bucket the log of its probability in good documents over that in all.

    All documents are counted. What reaches the driver is one number for each
    bucket and model.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, good = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in bounded(batches, "text"):
            grams, row = ngram_buckets(batch["text"], buckets)
            every += np.bincount(grams, minlength=buckets)
            chosen = batch["good"].fill_null(False).to_numpy(zero_copy_only=False)
            good += np.bincount(grams[chosen[row]], minlength=buckets)
        yield pa.record_batch([np.arange(buckets), every, good], ["bucket", "n", "good"])

    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(sample.where("good")), "id", "left").select("text", "good"))
    counts = marked.mapInArrow(counted, "bucket long, n long, good long").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")).toPandas().set_index("bucket")
    counts = counts.reindex(range(buckets), fill_value=0) + 1
    return np.log(counts["good"] / counts["good"].sum()).to_numpy() - np.log(
        counts["n"] / counts["n"].sum()).to_numpy()


def with_log_weight(docs: DataFrame, log_ratio: np.ndarray, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``; 0 for a null or empty text. Replaces a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio)
    kept = [f for f in docs.schema.fields if f.name != "log_weight"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            grams, row = ngram_buckets(batch[text_col].cast(pa.string()), len(shared.value))
            weight = np.bincount(row, shared.value[grams], minlength=len(batch)).astype(float)
            yield pa.record_batch([*[batch[f.name] for f in kept], pa.array(weight)],
                                  [*[f.name for f in kept], "log_weight"])

    return docs.mapInArrow(weighed, T.StructType([*kept, T.StructField("log_weight", T.DoubleType())]))


def gumbel(id_col: str, seed: int = SEED) -> Column:
    """Gumbel noise that depends on the id alone, so that a repeated task draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return -F.log(-F.log(uniform))


def kth_highest(keys: DataFrame, k: int) -> float:
    """The ``k``-th highest value of the column ``key``, by narrowing histograms."""
    low, high, n = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= n or low is None:
        return float("-inf")
    while True:
        width = (high - low) / _BINS
        if low + width <= low or high - width >= high:
            return low
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(_BINS - 1))
        bins = {r["bin"]: r for r in keys.where(F.col("key").between(low, high)).groupBy(place.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        for at in sorted(bins, reverse=True):
            if k <= bins[at]["n"]:
                break
            k -= bins[at]["n"]
        low, high = bins[at]["low"], bins[at]["high"]
        if low == high or bins[at]["n"] == k:
            return low


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight from which on keeping documents tells good from bad best."""
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    if good.all() or not good.any():
        return float("-inf")
    right = np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()
    right[:-1][weights[1:] == weights[:-1]] = -1
    at = int(np.argmax(right))
    return float("inf") if at + 1 == len(weights) else float(weights[at] + weights[at + 1]) / 2


def select_quality(docs: DataFrame, labels: DataFrame, *, k: int | None = None,
                   temperature: float = TEMPERATURE, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """The ``k`` documents that resampling draws, with their ``log_weight``.

    By default ``k`` is the number of documents whose weight is at or above the
    value that separates labelled good and bad documents best. ``temperature``
    scales the noise: at 1 documents are drawn in proportion to their weights, and
    the lower it is, the nearer the draw comes to taking the highest weights.

    At most ``LABELLED_ROWS`` labelled rows are used; every document counts for the
    model of all text, and every document is weighed. Null and empty texts weigh 0
    in the log. Rows that tie with the last one drawn are drawn too, such as rows
    that repeat an id and text. Without labels, or with labels of one kind only,
    all documents stay. An empty table gives an empty result.
    """
    sample = checkpointed(labelled_sample(labels, id_col=id_col, label_col=label_col))
    ratio = fit_log_ratio(docs, sample, id_col=id_col, text_col=text_col)
    weighed = with_log_weight(docs, ratio, text_col=text_col)
    key = F.col("log_weight") + temperature * gumbel(id_col)
    keys = checkpointed(weighed.select(F.col(id_col).alias("id"), "log_weight", key.alias("key")))
    if k is None:
        known = keys.join(F.broadcast(sample), "id").select("log_weight", "good").toPandas()
        cut = best_cut(known["log_weight"].to_numpy(float), known["good"].to_numpy(bool))
        k = keys.where(F.col("log_weight") >= cut).count()
    return weighed.where(key >= kth_highest(keys, k)) if k else weighed.limit(0)
