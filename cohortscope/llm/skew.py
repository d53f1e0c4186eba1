"""Joining rows with totals of their own keys when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``totals``, an aggregate that has one row for each of the keys.

    Adaptive execution splits a skewed key over tasks, and copies its total to each, only
    where both sides are shuffled for the join. An aggregate lies by its keys already and
    is not, so the join takes the first key, a long, with its bits turned round. Rows
    with a null key have no match.
    """
    first = keys[0]
    turned = F.bitwise_not(first)
    return (rows.withColumn(first, turned).join(totals.withColumn(first, turned), keys)
            .withColumn(first, turned))
