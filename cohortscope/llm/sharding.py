"""Cutting a table into shards of bounded size by extendible hashing.

The leading bits of a row's hash name its bucket. A bucket over the byte limit is
split on one more bit, and only such buckets are, so shards end at different
depths and none is larger than it may be. The volume of every bucket follows from
one histogram over hash prefixes that are a little longer than the shards are
expected to need; only rows of buckets that are still too large at its end are
read again, with the next bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 32 << 20
SPARE_BITS = 4
HASH_BITS = 64


def _prefix(bits: Column | str, drop: Column | int) -> Column:
    """``bits`` without its last ``drop`` bits; none are left when all are dropped."""
    drop = F.lit(drop) if isinstance(drop, int) else drop
    column = F.col(bits) if isinstance(bits, str) else bits
    return F.when(drop >= HASH_BITS, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", column, drop))


def _split(rows: DataFrame, start: int, end: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Shards between two depths, by the cells (prefixes of ``end`` bits) they hold; open cells."""
    cells = (rows.groupBy(_prefix("hash", HASH_BITS - end).alias("cell"))
             .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"),
                  F.min("hash").alias("low"), F.max("hash").alias("high")))
    above = cells.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"))
    above = above.withColumn("prefix", _prefix("cell", F.lit(end) - F.col("depth")))
    # One hash value alone cannot be split by its bits.
    whole = (above.groupBy("depth", "prefix")
             .agg(F.sum("size").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
                  F.min("low").alias("low"), F.max("high").alias("high"))
             .where((F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high")))
             .drop("low", "high"))
    first = above.join(whole, ["depth", "prefix"]).groupBy("cell").agg(
        F.min_by(F.struct("depth", "prefix", "shard_bytes", "shard_rows"), "depth").alias("shard"))
    return first, cells.join(first, "cell", "left_anti").select("cell")


def shard(docs: DataFrame, *, limit: int = SHARD_BYTES, id_col: str = "doc_id",
          text_col: str = "text", size: Column | None = None, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with the shard it belongs to.

    Adds ``shard`` (the hash bits of its bucket after an ``s``; ``s`` alone when all
    fits one shard), ``shard_bytes`` and ``shard_rows``. A row's size is its text's
    length in UTF-8 bytes, or ``size``; null and empty texts take no room. No shard
    exceeds ``limit`` bytes but one that holds a single larger row.

    Rows that repeat an id share its hash. Should they alone exceed the limit, they
    are dealt at random over parts of half the limit on average, named ``s..-0``,
    ``s..-1`` and so on, whose figures are then those of all parts together. Rows
    without an id are treated as rows of one id. An empty table gives an empty
    result; columns with the names of the added ones are replaced.
    """
    volume = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) if size is None else size
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.lit(seed), id_col).alias("hash"),
                       volume.cast("long").alias("size"))
    light = rows.select("hash", "size")
    total = light.agg(F.sum("size")).first()[0] or 0
    step = max(1, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS
    placed = rows.withColumn("shard", F.lit(None).cast(
        "struct<depth:int,prefix:bigint,shard_bytes:bigint,shard_rows:bigint>"))
    for start in range(0, HASH_BITS, step):
        end = min(HASH_BITS, start + step)
        shards, still_open = _split(light, start, end, limit)
        cell = _prefix("hash", HASH_BITS - end)
        placed = (placed.withColumn("cell", cell).join(shards.withColumnRenamed("shard", "new"), "cell", "left")
                  .withColumn("shard", F.coalesce("shard", "new")).drop("cell", "new"))
        if still_open.isEmpty():
            break
        light = light.withColumn("cell", cell).join(still_open, "cell", "left_semi").drop("cell")
    found = F.col("shard")
    parts = F.ceil(2 * found["shard_bytes"] / limit)
    part = F.when((found["shard_bytes"] > limit) & (found["shard_rows"] > 1),
                  F.concat(F.lit("-"), F.pmod(F.xxhash64(F.monotonically_increasing_id()), parts).cast("string")))
    name = F.concat(F.lit("s"), F.when(found["depth"] > 0, F.lpad(F.bin(found["prefix"]), found["depth"], "0"))
                    .otherwise(""), F.coalesce(part, F.lit("")))
    kept = [c for c in docs.columns if c not in ("shard", "shard_bytes", "shard_rows")]
    return placed.select(*[F.col("doc")[c].alias(c) for c in kept], name.alias("shard"),
                         found["shard_bytes"].alias("shard_bytes"), found["shard_rows"].alias("shard_rows"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes a table made by :func:`shard` as Parquet, one folder for each shard.

    Fails when ``path`` exists.
    """
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
