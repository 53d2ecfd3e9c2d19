"""Percentiles by narrowing ranges equal Spark's own, on values made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from listing_analytics.operators.ranks import exact_percentiles

LEVELS = {"low": 0.0, "q1": 0.25, "p37": 0.37, "median": 0.5, "high": 1.0}


def test_equals_percentile_on_odd_groups(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "two": [1, 1_000_000_000_000],
        "same": [5] * 40,
        "negative": [-3, -2, 0, 4],
        "wide": [rng.randrange(10**15) for _ in range(3_000)],
        "hot": [rng.choice([10, 11, 12, 10**9]) for _ in range(4_000)],
        None: [1, 2],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    df = spark.createDataFrame(rows, "value string, n long")  # names that are also used inside
    got = exact_percentiles(df, ["value"], "n", LEVELS)
    own = df.dropna().groupBy("value").agg(F.count("*").alias("n"), F.percentile("n", list(LEVELS.values())).alias("p"))
    expected = {r.value: (r.n, *r.p) for r in own.collect()}
    found = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert found.keys() == expected.keys()
    for name, row in expected.items():
        assert all(abs(a - b) <= 1e-12 * abs(b) for a, b in zip(found[name], row, strict=True)), name


def test_empty_table(spark):
    empty = spark.createDataFrame([], "item int, price long")
    assert exact_percentiles(empty, ["item"], "price", LEVELS).isEmpty()
