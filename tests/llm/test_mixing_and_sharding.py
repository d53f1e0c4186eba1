"""Source mixing, sharding and quality selection: their promises on rows the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.mixing import mix_sources, period_slots
from cohortscope.llm.quality import kth_highest, select_quality
from cohortscope.llm.sharding import shard, write_shards

SCHEMA = "doc_id long, text string, source string, name string, key int, slot int, hash int, cell int, log_weight int"


def table(spark, rows):
    # Extra columns have names that the operators use themselves.
    return spark.createDataFrame([(*r, "n", 1, 2, 3, 4, 5) for r in rows], SCHEMA)


def test_a_period_keeps_every_source_within_one_block_of_its_share():
    rng = random.Random(1)
    for _ in range(200):
        weights = {str(i): rng.choice([1, 2, 7, 40, 133]) for i in range(rng.randrange(1, 12))}
        total = sum(weights.values())
        slots = period_slots(weights)
        assert sorted(s for part in slots.values() for s in part) == list(range(total))
        for name, w in weights.items():
            for k, slot in enumerate(slots[name]):
                assert k * total // w <= slot < -(-(k + 1) * total // w)


def test_every_row_is_in_the_mix_and_shares_hold_while_sources_last(spark):
    rows = [(i, "x" * 100, "abc"[min(2, i % 5)]) for i in range(3000)]
    rows += [(5000, None, None), (5001, "", "a"), (5002, "y" * 5000, "d"), (None, "z", "a"), (7, "x" * 100, "c")]
    docs = table(spark, rows)
    mixed = mix_sources(docs, {"a": 2, "b": 1, "c": 1}, block_chars=1000)
    got = mixed.orderBy("mix_slot", "mix_offset").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert got[0].asDict().keys() >= {"name", "key", "slot"}
    blocks = {}
    for r in got:
        blocks.setdefault(r["mix_slot"], set()).add((r["mix_source"], r["mix_block"]))
    assert all(len(b) == 1 for b in blocks.values())
    order = [next(iter(blocks[s]))[0] for s in sorted(blocks)][:80]
    for upto in range(1, 81):
        assert abs(order[:upto].count("a") - upto * 0.5) < 2
        assert abs(order[:upto].count("b") - upto * 0.25) < 2
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs).count() == len(rows)


def test_each_of_many_small_sources_is_spread_by_its_own_weight(spark):
    rows = [(i, "x" * 100, str(i % 2000)) for i in range(40_000)]
    rows += [(50_000 + i, "x" * 100, "2000") for i in range(40)]  # twice the text
    got = mix_sources(table(spark, rows), block_chars=1000).orderBy("mix_slot", "mix_offset").collect()
    assert len(got) == len(rows) and len({r["mix_source"] for r in got}) == 2001
    places = {}
    for place, r in enumerate(got):
        places.setdefault(r["mix_source"], []).append(place)
    for name, found in places.items():
        pace = 2001.4 / (2 ** 0.5 if name == "2000" else 1)
        assert all(abs(place - (k + 0.5) * pace) < pace for k, place in enumerate(found[:20]))


def test_a_source_keeps_to_its_exact_weight_in_a_long_mix(spark):
    # Weights that no thousandths can state, over some 60 periods.
    weights = {"a": 1.4, "b": 998.6}
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"),
                                      F.when(F.col("id") < 100, "a").otherwise("b").alias("source"))
    got = mix_sources(docs, weights, block_chars=10).orderBy("mix_slot").select("mix_source").collect()
    found = [place for place, r in enumerate(got) if r["mix_source"] == "a"]
    assert all(abs(place * 0.0014 - k) < 2 for k, place in enumerate(found) if place < 59_000)


def test_only_oversized_buckets_are_split(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(200), "s") for i in range(2000)]
    rows += [(9000, "big" * 3000, "s"), (9001, None, "s"), (9002, "", None)]
    docs = table(spark, rows)
    got = shard(docs, limit=5000).collect()
    assert len(got) == len(rows)
    held = {}
    for r in got:
        held.setdefault(r["shard"], []).append(r)
    for name, part in held.items():
        size = sum(len(r["text"] or "") for r in part)
        assert size == part[0]["shard_bytes"] and len(part) == part[0]["shard_rows"]
        assert size <= 5000 or len(part) == 1 or sum(len(r["text"] or "") > 0 for r in part) == 1
        parent = [r for other in held for r in held[other] if other.startswith(name[:-1])]
        assert name == "s" or sum(len(r["text"] or "") for r in parent) > 5000
        assert not any(other != name and other.startswith(name) for other in held)
    assert {r["shard"] for r in shard(docs.where("doc_id < 10")).collect()} == {"s"}
    assert shard(docs.limit(0)).count() == 0
    write_shards(shard(docs, limit=50_000), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_rows_of_one_id_are_spread_when_they_outgrow_a_shard(spark):
    docs = table(spark, [(1, "x" * 100, "s")] * 400)
    sizes = shard(docs, limit=8000).groupBy("shard").agg(F.sum(F.length("text")).alias("n")).collect()
    assert len(sizes) > 4 and all(r["n"] <= 8000 for r in sizes)


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up prose and junk.
    rng = random.Random(4)
    words = "the of and to in on river stone house green walks over under bright morning".split()

    def text(good):
        out = [rng.choice(words) for _ in range(rng.randrange(20, 120))]
        return " ".join(out if good else [w.upper() + rng.choice(["!!", "$$$", "%%"]) for w in out])

    rows = [(i, text(i % 5 > 0), "s") for i in range(1500)]
    docs = table(spark, rows)
    return docs, spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(500)], "doc_id long, quality int, toxic int")


def test_selection_is_right_on_documents_without_labels(spark, labelled):
    docs, labels = labelled
    kept = {r["doc_id"] for r in select_quality(docs, labels).select("doc_id").collect()}
    held_out = range(500, 1500)
    right = sum((i in kept) == (i % 5 > 0) for i in held_out)
    assert right >= 0.98 * len(held_out)


def test_selection_with_odd_rows(spark, labelled):
    docs, labels = labelled
    odd = docs.union(table(spark, [(None, "the river", "s"), (9000, None, "s"), (9001, "", "s")]))
    assert select_quality(odd, labels, k=40).count() == 40
    assert select_quality(odd, labels.where("quality = 1")).count() == odd.count()
    assert select_quality(odd, labels.limit(0)).count() == odd.count()
    assert select_quality(docs.limit(0), labels).count() == 0


def test_kth_highest_is_exact(spark):
    rng = random.Random(5)
    values = [rng.choice([rng.gauss(0, 1), 3.0, 1e9 * rng.random()]) for _ in range(3000)]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 2, 700, 1500, 2999):
        assert kth_highest(keys, k) == sorted(values, reverse=True)[k - 1]
