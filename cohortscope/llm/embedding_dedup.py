"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Vectors are normalised, so a cosine of at least ``t`` is a Euclidean distance of
at most ``sqrt(2 - 2 t)``. Each table hashes a vector to the cells in which its
projections on Gaussian directions fall; near vectors share all cells of some
table with high probability. The cosine of every pair that shares a bucket is
then computed in double precision, so no link is wrong.

Equal vectors are put together first and counted with their number. Buckets
larger than a block are checked block against block, so a large group of near
copies is spread over tasks. Pairs are counted where they meet first and never
leave the task: what leaves is a sum for each vector and one link to the
smallest vector it is joined with there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, smallest_reached
from .lineage import checkpointed
from .topk_search import finite

TABLES = 16
PROJECTIONS = 8
CELL_WIDTH = 2.0
BLOCK_ROWS = 2048
SEED = 20_240_501


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length one, in double precision; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(sizes, default=0)))
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)  # keeps squares from overflowing
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def bucket_codes(rows: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """For each row and table a 64-bit hash of the cells its projections fall in.

    Row ``d`` of the directions depends on ``d`` alone, so vectors of different
    length are hashed alike.
    """
    n = tables * projections
    directions = np.stack([np.random.default_rng([SEED, d]).standard_normal(n)
                           for d in range(rows.shape[1])]) if rows.shape[1] else np.zeros((0, n))
    offsets = np.random.default_rng(SEED).uniform(0, width, n)
    cells = np.floor((rows @ directions + offsets) / width).astype(np.int64).view(np.uint64)
    code = np.zeros((len(rows), tables), np.uint64)
    for p in range(projections):
        code = (code ^ cells[:, p::projections]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return code.view(np.int64)


def _hashed(tables: int, projections: int, width: float):
    def hashed(batches):
        for batch in batches:
            codes = bucket_codes(unit_rows(batch["vector"]), tables, projections, width)
            lists = pa.FixedSizeListArray.from_arrays(codes.ravel(), tables).cast(pa.list_(pa.int64()))
            yield pa.record_batch([batch["id"], batch["copies"], batch["vector"], lists],
                                  ["id", "copies", "vector", "codes"])
    return hashed


def _linked(threshold: float):
    def linked(bucket: pa.Table) -> pa.Table:
        """Links between the vectors of one block, or of two different ones."""
        bucket = bucket.sort_by("id")
        ids, copies = bucket["id"].to_numpy(), bucket["copies"].to_numpy()
        table, low, high = (bucket[c][0].as_py() for c in ("table", "low", "high"))
        rows = unit_rows(bucket["vector"].combine_chunks())
        codes = bucket["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
        block = bucket["block"].to_numpy()
        ones, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = np.zeros(len(ids), np.int64)
        reached = np.arange(len(ids))
        for start in range(0, len(ones), 256):
            part = ones[start:start + 256]
            i, j = np.nonzero(rows[part] @ rows[others].T >= threshold)
            i, j = part[i], others[j]
            keep = i < j if low == high else np.ones(len(i), bool)
            i, j = i[keep], j[keep]
            for t in range(table):  # such a pair was counted in that table
                new = codes[i, t] != codes[j, t]
                i, j = i[new], j[new]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            reached = smallest_reached(len(ids), np.concatenate([i, np.arange(len(ids))]),
                                       np.concatenate([j, reached]))
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some], "other": ids[reached[some]]})
    return linked


def near_duplicates(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9, tables: int = TABLES, projections: int = PROJECTIONS,
                    cell_width: float = CELL_WIDTH, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of vectors that links of at least ``threshold`` cosine join.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (true for that smallest id). With the default tables a pair at a cosine of
    0.9 is found with probability 0.97, one at 0.95 with 0.998; equal vectors
    always. Vectors that are null, empty or zero, or hold a null or a number that
    is not finite, link with nothing and are kept, as are rows whose id is null.
    An empty table gives an empty result; other columns are ignored.
    """
    every = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = every.where(F.col("id").isNotNull() & finite(F.col("vector"))
                         & F.exists("vector", lambda x: x != 0))
    distinct = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    kind = dict(usable.dtypes)["vector"]
    hashed = (distinct.select("id", "copies", "vector")
              .mapInArrow(_hashed(tables, projections, cell_width),
                          f"id long, copies long, vector {kind}, codes array<long>"))
    placed = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    large = (placed.groupBy("table", "code").count().where(F.col("count") > block_rows)
             .select("table", "code", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    meeting = (placed.join(large, ["table", "code"], "left")
               .select("*", own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
               .select("id", "copies", "vector", "codes", "table", "code", "block",
                       F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))
    found = (meeting.groupBy("table", "code", "low", "high")
             .applyInArrow(_linked(threshold), "id long, links long, other long"))
    found = checkpointed(found)
    groups = connected_components(found, "id", "other")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    return (every.join(classes, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
