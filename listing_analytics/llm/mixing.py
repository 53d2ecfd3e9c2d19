"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source has a target repetition rate: its target share of all text over its
present share. A document's number of copies is drawn from a Poisson
distribution with that mean, by inverting the distribution at a number hashed
from the document and a seed. So every task draws alone, a second run draws the
same, and no source is gathered anywhere. The rates, one row for each source, are
a table of their own, which Spark broadcasts while its files are small; so texts
move once, when the copies are dealt to partitions and sorted there by another
hash, which shuffles them globally.

Defined results: rows without a source are a source of their own. A null text
weighs as much as an empty one. Rows that repeat a document get equal numbers of
copies. Sources missing from the given weights, or with a null, zero or negative
weight, are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read, stored

SEED = 20_240_601
#: Target weight of a source: its size to this power. Below 1, small sources gain.
TEMPERATURE = 0.5
#: A larger mean is drawn as a sum of parts with at most this mean each. At 32,
#: a count beyond 128 has a chance under 1e-30, less than a double can tell.
PART_MEAN = 32
MOST_PER_PART = 128


def source_sizes(docs: DataFrame) -> DataFrame:
    """source, size: characters of text, and one for each document."""
    size = F.sum(F.length(F.coalesce("text", F.lit(""))).cast("double") + 1)
    return docs.groupBy("source").agg(size.alias("size"))


def temperature_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """source, weight: each source's size to the power ``temperature``."""
    return source_sizes(docs).select("source", F.pow("size", F.lit(temperature)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """source, rate: how often the mixture should hold each document of a source.

    The mean size of the mixture equals that of the sources it draws from.
    """
    asked = weights.where("weight > 0").select(F.col("source").alias("asked"), "weight")
    sizes = source_sizes(docs).join(asked, F.col("source").eqNullSafe(F.col("asked")))
    total = sizes.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_sizes") / F.col("size")
    return sizes.join(F.broadcast(total)).select("source", rate.alias("rate"))


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(2.0**53)


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... for ``mean``."""
    zero = F.exp(-mean)

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    start = F.struct(zero.alias("p"), F.array(zero).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_PART)), start, step)["sums"]


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixture: rows of ``docs``, each as often as drawn, in random order."""
    rates = (
        repetition_rates(docs, weights)
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int"))
        .select(F.col("source").alias("of"), "parts", _distribution(F.col("rate") / F.col("parts")).alias("distribution"))
    )
    rates = stored(rates, "source-rates")
    rows = docs.select(
        F.struct("*").alias("document"), "source", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("draw")
    )
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("distribution", lambda p: p <= _unit(F.col("draw"), part))),
    )
    return (
        rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("document", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64("copy", "draw"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("document.*")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the folder, mixed so that small sources gain weight."""
    docs = read(spark, folder, "documents")
    return mix_sources(docs, temperature_weights(docs))
