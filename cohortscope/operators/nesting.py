"""Nesting aggregated rows into ordered arrays per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(order: Sequence[Column | str], fields: Sequence[str],
                 where: Column | None = None) -> Column:
    """``collect_list`` of ``fields`` structs, sorted by ``order`` then by the fields.

    ``collect_list`` order depends on partitioning, so the list is always
    sorted after collection; the sort keys are dropped from the elements.
    Rows failing ``where`` are left out (the group itself stays).
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)],
                      *[F.col(f).alias(f) for f in fields])
    if where is not None:
        packed = F.when(where, packed)
    sorted_list = F.array_sort(F.collect_list(packed))
    return F.transform(sorted_list, lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def nest_ordered(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                 fields: Sequence[str], name: str) -> DataFrame:
    """One row per ``group`` with an ordered array ``name`` of its rows."""
    return df.groupBy(*group).agg(ordered_list(order, fields).alias(name))
