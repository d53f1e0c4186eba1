"""Removing repeated passages of lines.

Every three consecutive lines that are not blank form a window. A window that
also occurs earlier in the corpus (in a document with a smaller id, or further up
in the same one) marks its lines; the marks of overlapping windows merge, and the
marked stretches go, blank lines inside them included. Lines that repeat on their
own, such as a common heading, stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import join_totals

WINDOW = 3


def drop_stretches(text: str, starts: Iterable[int], window: int = WINDOW) -> tuple[str, int]:
    """``text`` without the windows of non-blank lines that begin at ``starts``; lines removed."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    kept, upto = [], 0
    for start in sorted(starts):
        first, last = filled[start], filled[start + window - 1]
        kept += lines[upto:max(upto, first)]
        upto = max(upto, last + 1)
    kept += lines[upto:]
    return "\n".join(kept), len(lines) - len(kept)


def _cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, starts in batches:
        yield pd.DataFrame([(None, None) if s is None else drop_stretches(t, s)
                            for t, s in zip(texts, starts, strict=True)], columns=["text", "removed"])


def dedup_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages of three or more lines that occur earlier.

    Returns all columns, with the cleaned text and a new column ``lines_removed``
    (which replaces one of that name). Documents come in the order of their ids.
    Lines are compared exactly and end at ``\\n``. A document may end up with an
    empty text; none is dropped. Null and empty texts, texts of fewer than three
    filled lines and rows without an id stay as they are. Rows that repeat an id
    count as one document and are treated alike if their texts are equal; if not,
    the texts are cleaned independently of each other. An empty table gives an
    empty result.
    """
    filled = F.filter(F.split(F.col(text_col), "\n", -1), lambda line: F.trim(line, F.lit(" \t\r")) != "")
    # Two 64-bit hashes with different seeds: no false repeats in any corpus.
    hashes = F.transform(filled, lambda line: F.struct(F.xxhash64(line).alias("x"),
                                                       F.xxhash64(F.lit(1), line).alias("y")))
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), hashes.alias("h"))
    windows = lines.where(F.size("h") >= WINDOW).select("id", "version", F.posexplode(F.transform(
        F.slice("h", 1, F.size("h") - (WINDOW - 1)),
        lambda _, i: F.struct(*[F.xxhash64(*[F.get("h", i + k)[part] for k in range(WINDOW)]).alias(part)
                                for part in ("x", "y")]))).alias("start", "w"))
    windows = windows.select("id", "version", "start", "w.x", "w.y")
    repeated = (windows.groupBy("x", "y")
                .agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    later = (join_totals(windows, repeated, ["x", "y"])
             .where(F.struct("id", "start") > F.col("first"))
             .groupBy("id", "version").agg(F.sort_array(F.collect_set("start")).alias("starts")))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("version"))
    joined = rows.join(later, ["id", "version"], "left")
    clean = F.pandas_udf(_cleaned, "text string, removed int")
    text = F.col("doc")[text_col]
    cleaned = joined.withColumn("new", clean(F.when(F.col("starts").isNotNull(), text), "starts"))
    text = F.when(F.col("starts").isNotNull(), F.col("new.text")).otherwise(text)
    return cleaned.select(*[(text if c == text_col else F.col("doc")[c]).alias(c)
                            for c in docs.columns if c != "lines_removed"],
                          F.coalesce("new.removed", F.lit(0)).alias("lines_removed"))
