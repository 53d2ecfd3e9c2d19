"""Exact percentiles of groups of any size, by narrowing price ranges.

``percentile`` keeps all distinct values of a group in one task. Here rows are
first counted per value. Then each wanted rank has a range of values that holds
it, at first the whole group's. Every pass splits the open ranges into equal
parts, counts the rows of each part, and goes on with the part that holds the
rank, until one value is left. A task so never holds more than ``PARTS`` counts
of a range, and a group's values stay spread over all tasks. Prices below
10,000,000,000 take at most four passes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics import config
from listing_analytics import session as sess
from listing_analytics.operators.fence import clean_listings

PARTS = 1024

PRICE_LEVELS = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def exact_percentiles(rows: DataFrame, group: list[str], value: str, levels: dict[str, float]) -> DataFrame:
    """Each group with its number of rows ``n`` and one interpolated percentile per level.

    Equals ``percentile`` of the whole-number column ``value``, whose greatest and
    least values in a group must differ by less than 2**63. Rows without a value
    or without a complete group key are left out. ``levels`` names the columns.
    """
    work = sess.new_work_dir(rows.sparkSession, "percentiles")

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    keys = [f"key_{i}" for i in range(len(group))]
    values = rows.select(*(F.col(c).alias(k) for c, k in zip(group, keys, strict=True)), F.col(value).cast("long").alias("value"))
    counts = kept(values.dropna().groupBy(*keys, "value").agg(F.count("*").alias("rows")), "counts")
    whole = counts.groupBy(*keys).agg(F.sum("rows").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    # The ranks on both sides of each level's place, counted from 0.
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in levels.values()]
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(x), F.ceil(x)) for x in places))))
    open_ranks = whole.select(*keys, "n", F.explode(ranks).alias("rank"), "low", "high", F.lit(0).cast("long").alias("before"))
    found, step = [], 0
    while True:
        ranges = kept(open_ranks, f"ranges-{step}")
        found.append(ranges.where("low = high"))
        open_ranks = ranges.where("low < high")
        if open_ranks.isEmpty():
            break
        open_ranks, step = _narrowed(counts, open_ranks, keys), step + 1

    at_rank = found[0]
    for more in found[1:]:
        at_rank = at_rank.union(more)
    held = at_rank.groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("at"))

    def interpolated(place: Column) -> Column:
        below = F.element_at("at", F.floor(place))
        above = F.element_at("at", F.ceil(place))
        return below + (place - F.floor(place)) * (above - below)

    percentiles = [interpolated(x).alias(name) for x, name in zip(places, levels, strict=True)]
    return held.select(*(F.col(k).alias(c) for k, c in zip(keys, group, strict=True)), "n", *percentiles)


def _narrowed(counts: DataFrame, ranks: DataFrame, keys: list[str]) -> DataFrame:
    """``ranks`` with the part of its range that holds each one.

    Ranges of a group are equal or apart, so a value falls in one of them at most.
    """
    ranges = ranks.select(*keys, F.col("low").alias("start"), F.col("high").alias("end")).distinct()
    part = F.floor((F.col("value") - F.col("start")) / (F.floor((F.col("end") - F.col("start")) / PARTS) + 1))
    parts = (
        counts.join(ranges, keys)
        .where("value between start and end")
        .groupBy(*keys, "start", part.alias("part"))
        .agg(F.sum("rows").alias("rows"), F.min("value").alias("least"), F.max("value").alias("most"))
    )
    upto = F.sum("rows").over(Window.partitionBy(*keys, "start").orderBy("part"))
    parts = parts.withColumn("upto", upto).withColumnRenamed("start", "low")
    holds = (F.col("rank") >= F.col("before") + F.col("upto") - F.col("rows")) & (F.col("rank") < F.col("before") + F.col("upto"))
    return (
        ranks.join(parts, [*keys, "low"])
        .where(holds)
        .select(
            *keys,
            "n",
            "rank",
            F.col("least").alias("low"),
            F.col("most").alias("high"),
            (F.col("before") + F.col("upto") - F.col("rows")).alias("before"),
        )
    )


def price_history_levels(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """Per item, what share of all its listings so far was cheaper than which price, in gold.

    An item's group grows with the history, unlike that of one snapshot.
    """
    found = exact_percentiles(clean_listings(listings, cutoff), ["item_id"], "unit_price", PRICE_LEVELS)
    return found.select(
        "item_id",
        F.col("n").alias("n_listings"),
        *((F.col(name) / config.COPPER_PER_GOLD).alias(f"{name}_gold") for name in PRICE_LEVELS),
    )
