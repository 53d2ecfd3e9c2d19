"""The item snapshot mart: outlier-free price, supply and volatility.

One row per (item, snapshot) of staged listings. The aggregation is
partial-then-final, so a hot group is combined in every scan task before
the shuffle; the name join runs after grouping, when few rows are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics import config
from listing_analytics.functions.money import round4, safe_ratio
from listing_analytics.operators import fence as fence_ops
from listing_analytics.schemas import MART_COLUMNS

GROUP = ["item_id", "snapshot_timestamp"]


def snapshot_aggregates(staged: DataFrame) -> DataFrame:
    """Per (item, snapshot): minimum price, supply, listings and volatility.

    price_stddev is the sample standard deviation of gold prices (NULL for
    one listing); price_cv divides the unrounded deviation by the minimum
    price, not the mean, and is NULL when that minimum is 0.
    """
    agg = staged.groupBy(*GROUP).agg(
        F.min("unit_price_gold").alias("min_price_gold"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("auction_id").cast("long").alias("listing_count"),
        F.stddev_samp(F.col("unit_price_gold").cast("double")).alias("_sd"),
    )
    return agg.select(
        *GROUP,
        "min_price_gold",
        "total_quantity",
        "listing_count",
        round4("_sd").alias("price_stddev"),
        round4(safe_ratio("_sd", "min_price_gold")).alias("price_cv"),
    )


def name_items(aggregates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join item names. Unknown items keep a NULL name; an id listed k
    times in the lookup gives k rows, one per name."""
    names = lookup.select("item_id", "item_name")
    return aggregates.join(names, "item_id", "left").select(*MART_COLUMNS)


def item_snapshot_mart(
    listings: DataFrame,
    lookup: DataFrame,
    cutoff=config.ANALYSIS_CUTOFF,
) -> DataFrame:
    """The mart over stored listings: staging, aggregates, then names."""
    return name_items(snapshot_aggregates(fence_ops.staged_listings(listings, cutoff)), lookup)


def mart_rows(mart: DataFrame) -> DataFrame:
    """Mart rows taken once per (item, snapshot), names dropped.

    Duplicate lookup names multiply mart rows; series and KPIs count each
    (item, snapshot) once.
    """
    return mart.drop("item_name").dropDuplicates(GROUP)
