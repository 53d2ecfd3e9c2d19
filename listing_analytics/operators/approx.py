"""Approximate aggregates for fast previews over very large histories.

``percentile_approx`` and ``approx_count_distinct`` keep a fixed-size
sketch per group that merges map-side, so memory per group stays bounded
however many listings a group holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics import config
from listing_analytics.operators import fence as fence_ops
from listing_analytics.operators import mart as mart_ops

# Sketch accuracy: rank error at most n / ACCURACY (0.1% of the group).
ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
COUNT_RSD = 0.01


def approx_price_quartiles(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate Q1, median and Q3 of copper price per item and snapshot.

    Each value is a price that occurs in the group; n_listings is exact.
    """
    cleaned = fence_ops.clean_listings(listings, cutoff)
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy)
    agg = cleaned.groupBy(*fence_ops.GROUP).agg(
        F.count(F.lit(1)).alias("n_listings"), q.alias("q")
    )
    return agg.select(
        *fence_ops.GROUP,
        "n_listings",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def approx_daily_price_percentiles(
    listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF, accuracy: int = ACCURACY
) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per item and UTC day."""
    cleaned = fence_ops.clean_listings(listings, cutoff).withColumn("day", F.to_date("snapshot_timestamp"))
    q = F.percentile_approx("unit_price", [0.05, 0.5, 0.95], accuracy)
    agg = cleaned.groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("n_listings"), q.alias("q"))
    return agg.select(
        "item_id",
        "day",
        "n_listings",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def approx_listing_count(listings: DataFrame, rsd: float = COUNT_RSD) -> DataFrame:
    """Estimated distinct listings per item and UTC day, with exact rows."""
    return (
        listings.withColumn("day", F.to_date("snapshot_timestamp"))
        .groupBy("item_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("auction_id", rsd).alias("approx_listings"),
        )
    )


def approx_iqr_bounds(
    cleaned: DataFrame,
    k: float = config.FENCE_K,
    floor: float = config.FENCE_FLOOR,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Fence bounds from sketched quartiles (prices that occur in the group)."""
    q = F.percentile_approx("unit_price", [0.25, 0.75], accuracy)
    agg = cleaned.groupBy(*fence_ops.GROUP).agg(F.count(F.lit(1)).alias("n_listings"), q.alias("q"))
    q1 = F.col("q")[0].cast(fence_ops.QUARTILE_TYPE)
    q3 = F.col("q")[1].cast(fence_ops.QUARTILE_TYPE)
    kd, fd = F.lit(Decimal(str(k))), F.lit(Decimal(str(floor)))
    return agg.select(
        *fence_ops.GROUP,
        "n_listings",
        F.greatest(q1 - kd * (q3 - q1), fd * q1).cast(fence_ops.BOUND_TYPE).alias("lower_bound"),
        (q3 + kd * (q3 - q1)).cast(fence_ops.BOUND_TYPE).alias("upper_bound"),
    )


def approx_fence_mart(listings: DataFrame, lookup: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """The item snapshot mart with sketched quartiles for the fence.

    Same columns and aggregates as the exact mart; only the bounds are
    approximate, so a listing near a bound may fall on the other side.
    """
    cleaned = fence_ops.clean_listings(listings, cutoff)
    staged = fence_ops.staged_columns(fence_ops.fence(cleaned, approx_iqr_bounds(cleaned)))
    return mart_ops.name_items(mart_ops.snapshot_aggregates(staged), lookup)
