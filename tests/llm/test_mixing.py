from __future__ import annotations

import math

from pyspark.sql import functions as F

from listing_analytics.llm.mixing import mix_sources, repetition_rates, temperature_weights
from tests.llm.rows import documents, empty


def corpus(spark):
    return spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("same size").alias("text"), F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 200 > 0, "small").alias("source")
    )


def test_copies_follow_a_poisson_distribution(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("big", 1.0), ("small", 0.4), (None, 2.0)], "source string, weight double")
    rates = {r.source: r.rate for r in repetition_rates(docs, weights).collect()}
    mixed = mix_sources(docs, weights)
    counts = docs.join(mixed.groupBy("doc_id").count(), "doc_id", "left").fillna(0, "count")
    for source, rate in rates.items():
        drawn = counts.where(F.col("source").eqNullSafe(F.lit(source)))
        n, mean, variance, none = drawn.agg(
            F.count("*"), F.mean("count"), F.variance("count"), F.mean((F.col("count") == 0).cast("int"))
        ).first()
        spread = 5 * math.sqrt(rate / n)
        assert abs(mean - rate) < spread and abs(variance - rate) < 5 * rate * math.sqrt(3 / n) + spread
        assert abs(none - math.exp(-rate)) < 5 * math.sqrt(0.25 / n)
    assert rates[None] > 64  # drawn in parts
    assert mixed.exceptAll(mix_sources(docs, weights)).count() == 0
    first = [r.doc_id for r in mixed.limit(200).collect()]
    assert first != sorted(first)


def test_odd_rows(spark):
    docs = documents(spark)
    mixed = mix_sources(docs, temperature_weights(docs))
    assert mixed.columns == docs.columns and mixed.select("doc_id", "text").subtract(docs.select("doc_id", "text")).count() == 0
    only = spark.createDataFrame([("s1", 1.0), ("s0", 0.0), ("absent", 3.0)], "source string, weight double")
    assert {r.source for r in mix_sources(docs, only).collect()} <= {"s1"}
    assert mix_sources(empty(spark), temperature_weights(empty(spark))).count() == 0
