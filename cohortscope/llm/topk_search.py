"""Exact nearest rows by integer inner product, term at a time.

Every query meets every candidate, block against block. Within a pair of blocks
the candidates form postings (for each term the rows that hold it, with their
weights); the terms of a sparse query row scatter their weighted postings into a
dense array of scores, and a partition selection keeps the best few. The blocks'
best rows are then merged. Block sizes are fixed, so a task's memory does not
depend on the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048

_FOUND = "query_id long, vec_id long, score long"


def finite(vector: Column) -> Column:
    """True when the vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def quantized(vector: Column, scale: int) -> Column:
    """Integer weights ``floor(scale * x)``, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))


def _postings(vectors: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term the rows that hold it and their weights."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = np.flatnonzero(weights)
    held = held[np.argsort(terms[held], kind="stable")]
    names, starts = np.unique(terms[held], return_index=True)
    return {int(t): (rows[part], weights[part])
            for t, part in zip(names, np.split(held, starts[1:]), strict=True)}


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties to the smaller position."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows = np.flatnonzero(scores >= least)
    else:
        rows = np.arange(len(scores))
    return rows[np.argsort(-scores[rows], kind="stable")][:k]


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids):
            postings = _postings(candidates["weights"])
            for query, weights in zip(queries["id"].to_pylist(), queries["weights"], strict=True):
                scores = np.zeros(len(ids), np.int64)
                weights = weights.values.to_numpy()
                for term in np.flatnonzero(weights).tolist():
                    if term in postings:
                        rows, held = postings[term]
                        if len(rows) == len(ids):
                            scores += weights[term] * held
                        else:
                            scores[rows] += weights[term] * held
                others = np.flatnonzero(ids != query)
                best = others[best_rows(scores[others], k)]
                found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[]] * 3
        return pa.table({n: pa.array(x, pa.int64())
                         for n, x in zip(("query_id", "vec_id", "score"), columns, strict=True)})
    return search


def top_matches(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id",
                vector_col: str = "embedding", k: int = 5, scale: int = 256,
                candidates_per_block: int = CANDIDATES_PER_BLOCK,
                queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``is_query`` tells which rows of ``vectors`` are queries; candidates are all
    rows with another id. Components are first turned into ``floor(scale * x)``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going
    to the smaller id. Rows whose id or vector is null, or whose vector holds a
    null or a number that is not finite, take no part; a shorter vector counts as
    having zeros at its end. Rows that repeat an id are candidates each. With
    fewer than ``k`` candidates all are returned; an empty table gives no rows.
    Other columns are ignored.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & finite(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"),
        quantized(F.col(vector_col), scale).alias("weights"), is_query.alias("asks"))
    rows, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    n_candidates = -(-rows // candidates_per_block) or 1
    n_queries = -(-asking // queries_per_block) or 1

    def pairs(of: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        every = F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long"))
        return of.select("id", "weights", F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("long").alias(own),
                         F.explode(every).alias(other))

    queries = pairs(usable.where("asks"), "q", n_queries, "c", n_candidates)
    candidates = pairs(usable, "c", n_candidates, "q", n_queries)
    found = (queries.groupBy("c", "q").cogroup(candidates.groupBy("c", "q"))
             .applyInArrow(_search(k), _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
