"""What stands behind an item's supply: its price steps, and its changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics import config
from listing_analytics.operators import fence


def price_ladder(staged: DataFrame) -> DataFrame:
    """Units on offer up to every price of an item and snapshot, and their cost.

    Listings are summed per price first, so the running totals pass over
    distinct prices only. A null quantity counts as 0.
    """
    group = ["item_id", "snapshot_timestamp"]
    steps = staged.groupBy(*group, "unit_price_gold").agg(
        F.count("*").alias("listing_count"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
    )
    upwards = Window.partitionBy(*group).orderBy("unit_price_gold").rowsBetween(Window.unboundedPreceding, 0)
    cost = F.col("units").cast("decimal(20,0)") * F.col("unit_price_gold")
    return steps.withColumns(
        {
            "cumulative_units": F.sum("units").over(upwards),
            "cumulative_cost_gold": F.sum(cost).over(upwards).cast("decimal(38,4)"),
        }
    )


def snapshot_sides(snapshots: DataFrame) -> DataFrame:
    """Every snapshot but the first twice: with its own time and with the previous one as ``at``."""
    # One row per snapshot, so the window over all of them stays small.
    in_time = Window.orderBy("snapshot_timestamp")
    changes = (
        snapshots.select("snapshot_timestamp")
        .distinct()
        .withColumn("previous_snapshot", F.lag("snapshot_timestamp").over(in_time))
        .where("previous_snapshot is not null")
    )
    return changes.withColumn("at", F.explode(F.array("snapshot_timestamp", "previous_snapshot")))


def supply_flow(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """New, vanished and changed units of each item from one snapshot to the next.

    Every stored listing counts, outliers included. Each row is read once and
    takes part twice: in its own snapshot, and as the past of the next one.
    """
    rows = listings.where(F.col("snapshot_timestamp") >= F.lit(cutoff)).select(
        F.col("snapshot_timestamp").alias("at"), "item_id", "auction_id", F.coalesce("quantity", F.lit(0)).alias("units")
    )
    sides = snapshot_sides(rows.select(F.col("at").alias("snapshot_timestamp")))
    group = ["item_id", "snapshot_timestamp", "previous_snapshot"]
    is_now = F.col("at") == F.col("snapshot_timestamp")
    per_listing = (
        rows.join(sides, "at")
        .groupBy(*group, "auction_id")
        .agg(F.max(F.when(is_now, F.col("units"))).alias("now"), F.max(F.when(~is_now, F.col("units"))).alias("then"))
    )
    zero = F.lit(0).cast("long")
    return per_listing.groupBy(*group).agg(
        F.count_if(F.col("then").isNull()).alias("new_listings"),
        F.coalesce(F.sum(F.when(F.col("then").isNull(), F.col("now"))), zero).alias("new_units"),
        F.count_if(F.col("now").isNull()).alias("gone_listings"),
        F.coalesce(F.sum(F.when(F.col("now").isNull(), F.col("then"))), zero).alias("gone_units"),
        F.coalesce(F.sum(F.col("now") - F.col("then")), zero).alias("changed_units"),
    )


#: Seconds that a listing had left at least, by its stated remaining time.
GUARANTEED_SECONDS = {"MEDIUM": 30 * 60, "LONG": 2 * 3600, "VERY_LONG": 12 * 3600}


def sales_volume(listings: DataFrame, time_left: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """Units of each item sold since the previous snapshot, and their value.

    Units that a listing lost while it stayed were sold. A listing that is gone was
    sold out if it had more time left than has passed; otherwise it may have run
    out, and its units are unclear. Withdrawn listings can't be told from sold ones.
    The value counts only listings that the price fence keeps.
    """
    analysed = listings.where(F.col("snapshot_timestamp") >= F.lit(cutoff))
    bounds = fence.iqr_bounds(fence.clean_listings(listings, cutoff)).select(*fence.GROUP, "lower_bound", "upper_bound")
    price = F.col("unit_price").cast(fence.PRICE_TYPE)
    left = F.create_map(*(F.lit(x) for pair in GUARANTEED_SECONDS.items() for x in pair))
    rows = (
        analysed.join(time_left.select("id", "time_left"), "id", "left")
        .join(bounds, fence.GROUP, "left")
        .select(
            F.col("snapshot_timestamp").alias("at"),
            "item_id",
            "auction_id",
            F.struct(
                "quantity",
                F.when(price.between(F.col("lower_bound"), F.col("upper_bound")), price).alias("price"),
                F.coalesce(F.try_element_at(left, F.col("time_left")), F.lit(0)).alias("seconds"),
            ).alias("listing"),
        )
    )
    group = ["item_id", "snapshot_timestamp", "previous_snapshot"]
    is_now = F.col("at") == F.col("snapshot_timestamp")
    pairs = (
        rows.join(snapshot_sides(analysed), "at")
        .groupBy(*group, "auction_id")
        .agg(F.max(F.when(is_now, F.col("listing"))).alias("now"), F.max(F.when(~is_now, F.col("listing"))).alias("then"))
        .where("then IS NOT NULL")
    )
    passed = F.unix_micros("snapshot_timestamp") - F.unix_micros("previous_snapshot")
    zero = F.lit(0).cast("long")
    gone, units = F.col("now").isNull(), F.coalesce("then.quantity", zero)
    certain = F.col("then.seconds").cast("long") * 1_000_000 > passed
    parts = pairs.select(
        *group,
        F.when(gone, zero).otherwise(F.greatest(F.coalesce(F.col("then.quantity") - F.col("now.quantity"), zero), zero)).alias("partly"),
        F.when(gone & certain, units).otherwise(zero).alias("sold_out"),
        F.when(gone & ~certain, units).otherwise(zero).alias("unclear"),
        F.col("then.price").alias("price"),
    )
    value = (F.col("partly") + F.col("sold_out")).cast("decimal(18,0)") * F.coalesce(F.col("price"), F.lit(0)).cast("decimal(16,0)")
    return parts.groupBy(*group).agg(
        F.sum("partly").alias("partly_sold_units"),
        F.sum("sold_out").alias("sold_out_units"),
        F.sum("unclear").alias("unclear_units"),
        (F.sum(value.cast("decimal(28,0)")) * F.lit(Decimal(1) / config.COPPER_PER_GOLD)).cast("decimal(38,4)").alias("sold_value_gold"),
    )
