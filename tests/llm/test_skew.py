"""Joins with totals of hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.skew import join_totals

LOW = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def wary(spark):
    """A session that takes small partitions for skewed ones already."""
    session = spark.newSession()
    for name, value in LOW.items():
        session.conf.set(name, value)
    return session


def test_a_key_with_a_third_of_the_rows_is_spread_over_tasks(wary):
    hot = F.when(F.col("id") % 3 == 0, -7).otherwise(F.col("id"))
    rows = wary.range(300_000, numPartitions=8).select(hot.alias("a"), (F.col("id") % 2).alias("b"), "id")
    totals = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    is_hot = F.col("a") == -7
    held = join_totals(rows, totals, ["a", "b"]).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count_if(is_hot).alias("rows"), F.sum("id").alias("ids"), F.count_if(is_hot & (F.col("n") != 50_000)).alias("wrong")).collect()
    assert sum(r["ids"] for r in held) == sum(range(300_000))
    assert sum(r["rows"] for r in held) == 100_000 and not any(r["wrong"] for r in held)
    assert max(r["rows"] for r in held) < 30_000


def test_keys_and_columns_stay_as_they_are(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (-(1 << 63), "w")], "a long, t string")
    joined = join_totals(rows, rows.groupBy("a").count(), ["a"])
    assert sorted(tuple(r) for r in joined.select("a", "t", "count").collect()) == [
        (-(1 << 63), "w", 1), (1, "x", 2), (1, "y", 2)]
    assert join_totals(rows.limit(0), rows.groupBy("a").count(), ["a"]).count() == 0
