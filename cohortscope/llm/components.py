"""Connected components of a link table, by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the node's smallest
neighbour; a small-star step does the same for the smaller ones. Both keep the
components as they are, never add more links than there were, and end in one
star per component whose centre is its smallest id. The number of rounds grows
with the logarithm of the component's width, not with its size. Beforehand each
batch of links is thinned to one for every node, which shortens the way. Nothing is
collected: a round is one aggregation and one join, whose skewed keys adaptive
execution splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import checkpointed
from .skew import join_totals


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    return (join_totals(both, least, ["a"]).where("b > a and b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = join_totals(links, least, ["a"]).where("b != low").select(F.col("b").alias("a"),
                                                                      F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's links replaced by one from every node to the smallest it is joined with there."""
    for batch in batches:
        ids, place = np.unique(np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()]), return_inverse=True)
        least = smallest_reached(len(ids), *np.split(place, 2))
        others = np.flatnonzero(least != np.arange(len(ids)))
        yield pa.record_batch([ids[others], ids[least[others]]], ["a", "b"])


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a``-``b`` lead to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked id: ``node`` and ``component`` (its smallest id).

    ``links`` holds pairs of ids in any direction; repeated pairs, pairs of an id
    with itself and pairs with a null are allowed and change nothing. Smallest ids
    are not listed themselves (their component is their own id), nor are ids
    without a link; an empty table gives an empty result.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    now = checkpointed(links.where(a != b).select(a.alias("a"), b.alias("b"))
                       .mapInArrow(_thinned, "a long, b long").distinct())
    mark = _fingerprint(now)
    while mark[0]:
        now = checkpointed(_small_star(_large_star(now)))
        before, mark = mark, _fingerprint(now)
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
