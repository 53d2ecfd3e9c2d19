from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import exact_search


@pytest.mark.parametrize("scale", [1, 3e5])
def test_search_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, 0.0, 0.0, rng.gauss(0, scale)]) for _ in range(12)]) for i in range(300)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (420, None), (440, [None, 1.0]), (460, [math.nan]), (480, [math.inf]), (None, [1.0])]
    table = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", exact_search.integer_weights(F.col("embedding")).alias("weights"))
    got = exact_search.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    ints = {i: [math.floor(64 * x) for x in v] for i, v in rows[:302]}
    want = []
    for q in (i for i in ints if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v, strict=True)), i) for i, v in ints.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_and_no_candidates(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in exact_search.search(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 3)]
    assert exact_search.search(vectors.limit(0), vectors).count() == 0
