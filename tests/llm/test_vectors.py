"""Exact top-k search and embedding near-duplicates against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.llm.embedding_dedup import near_duplicates
from cohortscope.llm.topk_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, id string, links int"


def table(spark, rows):
    # Extra columns have the names of the operators' own.
    return spark.createDataFrame([(i, v, 0, "x", 1) for i, v in rows], SCHEMA)


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.12) for x in rng.choice(centres)]) for i in range(150)]
    rows += [(200 + i, list(rows[0][1])) for i in range(5)]  # equal vectors
    return rows + [(300, None), (301, []), (302, [0.0] * 8), (303, [float("nan")] * 8), (350, [None] * 8),
                   (400, [float("inf")] * 8), (450, [1.0, 2.0]), (None, [1.0] * 8)]


def test_top_matches_are_those_of_brute_force(spark, vectors):
    df = table(spark, vectors)
    held = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
            for r in df.collect() if r["vec_id"] is not None and usable(r["embedding"])}
    expected = {}
    for q in (i for i in held if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(held[q], v)), i) for i, v in held.items() if i != q)
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:5])}
    for sizes in ({}, {"candidates_per_block": 20, "queries_per_block": 2}):
        got = top_matches(df, F.col("vec_id") % 50 == 0, **sizes).collect()
        assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == expected
        assert len(got) == len(expected)


def test_few_candidates_and_no_rows(spark):
    df = table(spark, [(0, [1.0]), (1, [1.0]), (2, [1.0])])
    assert [(r["vec_id"], r["rank"]) for r in top_matches(df, F.col("vec_id") == 0).collect()] == [(1, 1), (2, 2)]
    assert top_matches(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_near_duplicates_are_those_of_brute_force(spark, vectors, block_rows):
    df = table(spark, vectors)
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    held = {i: v for i, v in rows if i is not None and usable(v) and any(v)}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    near = {i: {j for j in held if i != j and cosine(held[i], held[j]) >= 0.9} for i in held}
    group = {i: i for i, _ in rows}
    for _ in held:
        for i in held:
            group[i] = min([group[i], *(group[j] for j in near[i])])
    got = near_duplicates(df, tables=40, block_rows=block_rows).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (len(near.get(i, ())), group[i], group[i] == i)


def test_default_parameters_find_nearly_all_links_of_brute_force(spark):
    rng = np.random.default_rng(3)
    a, b = rng.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    rows = np.concatenate([a, 0.901 * a + math.sqrt(1 - 0.901 ** 2) * b]).astype(np.float32)
    exact = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = int((exact @ exact.T >= 0.9).sum()) - len(rows)
    found = near_duplicates(table(spark, list(enumerate(rows.tolist())))).agg(F.sum("n_links")).first()[0]
    assert links >= 4000 and 0.96 * links <= found <= links
