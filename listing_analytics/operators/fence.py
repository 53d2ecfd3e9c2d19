"""Staging: clean stored listings and remove price outliers per snapshot.

Plan shape, chosen for large and skewed inputs:

1. ``price_quartiles`` aggregates exact, linearly interpolated quartiles per
   (item, snapshot). ``percentile`` keeps a value-to-count map per group and
   combines it map-side, so only distinct prices cross the shuffle, and a
   group holding a third of all rows is spread over every scan task.
2. The per-group bounds are one row per group. Spark broadcasts them while
   their measured size is below its limit, and then the listings aren't
   shuffled for the fence; beyond it the join shuffles on the group key and
   adaptive execution splits skewed groups.

Bounds are compared exactly: quartiles of integer copper are multiples of
0.25, so they, the bounds and the 10% floor are held as decimals and each
price is compared with them without floating-point rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics import config
from listing_analytics.functions.money import copper_to_gold
from listing_analytics.functions.timefmt import hour_of

GROUP = ["item_id", "snapshot_timestamp"]

# Exact decimal types: quartiles and bounds of copper prices, and prices.
QUARTILE_TYPE = "decimal(24,2)"
BOUND_TYPE = "decimal(30,4)"
PRICE_TYPE = "decimal(20,0)"


def _lit_decimal(x) -> Column:
    return F.lit(Decimal(str(x)))


def clean_listings(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """Rows usable for analysis: item and price present, at or after ``cutoff``.

    Earlier rows stay in the stored table; gaps are never filled. A NULL
    quantity keeps its row.
    """
    return listings.where(
        F.col("item_id").isNotNull()
        & F.col("unit_price").isNotNull()
        & (F.col("snapshot_timestamp") >= F.lit(cutoff))
    )


def price_quartiles(cleaned: DataFrame, probabilities=(0.25, 0.75)) -> DataFrame:
    """Exact, interpolated percentiles of copper price per (item, snapshot).

    Each listing counts once whatever its quantity. Returns the group key,
    ``n_listings`` and one column ``p0``, ``p1``, ... per probability, as
    exact decimals.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = cleaned.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.percentile(F.col("unit_price"), probs).alias("_q"),
    )
    cols = [F.col(c) for c in GROUP] + [F.col("n_listings")]
    cols += [F.col("_q")[i].cast(QUARTILE_TYPE).alias(f"p{i}") for i in range(len(probabilities))]
    return agg.select(*cols)


def iqr_bounds(
    cleaned: DataFrame,
    k: float = config.FENCE_K,
    floor: float | None = config.FENCE_FLOOR,
    lower: bool = True,
) -> DataFrame:
    """Per-group quartiles and IQR fence in copper.

    upper = Q3 + k*IQR; lower = max(Q1 - k*IQR, floor*Q1). ``floor=None``
    leaves the plain IQR bound; ``lower=False`` drops the lower bound.
    Columns: group key, n_listings, q1, q3, lower_bound, upper_bound.
    """
    q = price_quartiles(cleaned).withColumnRenamed("p0", "q1").withColumnRenamed("p1", "q3")
    iqr = F.col("q3") - F.col("q1")
    upper = (F.col("q3") + _lit_decimal(k) * iqr).cast(BOUND_TYPE)
    plain_lower = F.col("q1") - _lit_decimal(k) * iqr
    if not lower:
        low = F.lit(None).cast(BOUND_TYPE)
    elif floor is None:
        low = plain_lower.cast(BOUND_TYPE)
    else:
        low = F.greatest(plain_lower, _lit_decimal(floor) * F.col("q1")).cast(BOUND_TYPE)
    return q.select(*GROUP, "n_listings", "q1", "q3", low.alias("lower_bound"), upper.alias("upper_bound"))


def percentile_cut(cleaned: DataFrame, probability: float = config.P99) -> DataFrame:
    """Per-group single upper cut at an interpolated percentile, in copper."""
    q = price_quartiles(cleaned, (probability,))
    return q.select(
        *GROUP,
        "n_listings",
        F.lit(None).cast(BOUND_TYPE).alias("lower_bound"),
        F.col("p0").cast(BOUND_TYPE).alias("upper_bound"),
    )


def with_bounds(cleaned: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach each listing's group bounds and a ``fence_side`` column.

    ``fence_side`` is 'low' below the lower bound, 'high' above the upper
    bound and NULL for a surviving listing; both bounds are inclusive.
    """
    b = bounds.select(*GROUP, "lower_bound", "upper_bound")
    price = F.col("unit_price").cast(PRICE_TYPE)
    side = (
        F.when(F.col("lower_bound").isNotNull() & (price < F.col("lower_bound")), F.lit("low"))
        .when(price > F.col("upper_bound"), F.lit("high"))
    )
    return cleaned.join(b, GROUP, "inner").withColumn("fence_side", side)


def staged_columns(rows: DataFrame) -> DataFrame:
    """The staging model's projection: gold price, 32-bit quantity, hour."""
    return rows.select(
        "auction_id",
        "item_id",
        copper_to_gold("unit_price").alias("unit_price_gold"),
        F.col("quantity").cast("int").alias("quantity"),
        "snapshot_timestamp",
        hour_of("snapshot_timestamp").alias("snapshot_hour"),
    )


def fence(cleaned: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep listings inside their group's bounds, applied once."""
    return with_bounds(cleaned, bounds).where(F.col("fence_side").isNull())


def staged_listings(
    listings: DataFrame,
    cutoff=config.ANALYSIS_CUTOFF,
    k: float = config.FENCE_K,
    floor: float | None = config.FENCE_FLOOR,
) -> DataFrame:
    """The staging model: clean, fence with the floored IQR bounds, project.

    Outliers shape the quartiles but are removed before any aggregate; one
    listing alone always survives.
    """
    cleaned = clean_listings(listings, cutoff)
    return staged_columns(fence(cleaned, iqr_bounds(cleaned, k, floor)))


def staged_upper_only(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF, k: float = config.FENCE_K) -> DataFrame:
    """Superseded fence: only the upper IQR bound; near-zero prices pass."""
    cleaned = clean_listings(listings, cutoff)
    return staged_columns(fence(cleaned, iqr_bounds(cleaned, k, lower=False)))


def staged_zero_floor(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF, k: float = config.FENCE_K) -> DataFrame:
    """Superseded fence: IQR bounds with the lower bound floored at zero."""
    cleaned = clean_listings(listings, cutoff)
    return staged_columns(fence(cleaned, iqr_bounds(cleaned, k, floor=0.0)))


def staged_p99(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF, probability: float = config.P99) -> DataFrame:
    """Superseded fence: keep prices at or below the group's 99th percentile.

    Unreliable in small groups, where the interpolated cut falls below a
    legitimate top price.
    """
    cleaned = clean_listings(listings, cutoff)
    return staged_columns(fence(cleaned, percentile_cut(cleaned, probability)))


def bounds_in_gold(bounds: DataFrame, copper_per_gold: int = config.COPPER_PER_GOLD) -> DataFrame:
    """Quartiles and bounds of ``iqr_bounds`` in gold, as doubles, for audit."""

    def gold(c: str) -> Column:
        return (F.col(c) / F.lit(copper_per_gold)).cast("double")

    return bounds.select(
        *GROUP,
        F.col("n_listings").cast("long").alias("n_listings"),
        gold("q1").alias("q1_price_gold"),
        gold("q3").alias("q3_price_gold"),
        gold("lower_bound").alias("lower_bound_gold"),
        gold("upper_bound").alias("upper_bound_gold"),
    )


def outlier_listings(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF, copper_per_gold: int = config.COPPER_PER_GOLD) -> DataFrame:
    """Cleaned listings the fence removes, with their side and the bounds."""
    cleaned = clean_listings(listings, cutoff)
    rows = with_bounds(cleaned, iqr_bounds(cleaned)).where(F.col("fence_side").isNotNull())
    return rows.select(
        "snapshot_timestamp",
        "auction_id",
        "item_id",
        "unit_price",
        F.col("fence_side").alias("side"),
        (F.col("lower_bound") / F.lit(copper_per_gold)).cast("double").alias("lower_bound_gold"),
        (F.col("upper_bound") / F.lit(copper_per_gold)).cast("double").alias("upper_bound_gold"),
    )


def row_count_reconcile(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """Per item: stored, cleaned and staged rows, and rows lost on each side.

    Both sides are per-item conditional counts, combined map-side before
    their shuffle; the fence verdict comes from ``with_bounds``.
    """
    cleaned = clean_listings(listings, cutoff)
    flags = listings.select(
        "item_id",
        (
            F.col("item_id").isNotNull()
            & F.col("unit_price").isNotNull()
            & (F.col("snapshot_timestamp") >= F.lit(cutoff))
        ).alias("is_clean"),
    )
    raw_counts = flags.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.col("is_clean")).alias("n_cleaned"),
    )
    fence_counts = (
        with_bounds(cleaned, iqr_bounds(cleaned))
        .groupBy("item_id")
        .agg(
            F.count_if(F.col("fence_side").isNull()).alias("n_staged"),
            F.count_if(F.col("fence_side") == "low").alias("dropped_low"),
            F.count_if(F.col("fence_side") == "high").alias("dropped_high"),
        )
    )
    zero = F.lit(0).cast("long")
    return raw_counts.join(fence_counts, "item_id", "left").select(
        "item_id",
        "n_raw",
        "n_cleaned",
        F.coalesce("n_staged", zero).alias("n_staged"),
        F.coalesce("dropped_low", zero).alias("dropped_low"),
        F.coalesce("dropped_high", zero).alias("dropped_high"),
    )
