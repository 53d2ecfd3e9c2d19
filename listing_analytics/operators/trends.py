"""Dashboard datasets built on the item snapshot mart.

The mart has one row per item and snapshot, so per-item windows hold one
item's series of snapshots (thousands of rows a year), never its listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window, WindowSpec

from listing_analytics import config
from listing_analytics.functions import money
from listing_analytics.functions.timefmt import hour_of, local_wall_clock
from listing_analytics.operators.mart import mart_rows

SERIES = ["item_id", "snapshot_timestamp"]


def _item_window():
    return Window.partitionBy("item_id")


def hour_over_hour(mart: DataFrame) -> DataFrame:
    """Change in supply and minimum price from the item's previous snapshot.

    Changes are kept only when the previous snapshot's UTC hour is exactly
    one hour earlier; after a gap, or with no previous snapshot, they are
    NULL. Each ``_pct`` divides by the previous value, NULL when it is 0.
    """
    rows = mart_rows(mart)
    w = _item_window().orderBy("snapshot_timestamp")
    prev_ts = F.lag("snapshot_timestamp").over(w)
    adjacent = hour_of(prev_ts) + F.expr("INTERVAL 1 HOUR") == hour_of("snapshot_timestamp")
    prev_q = F.lag("total_quantity").over(w)
    prev_p = F.lag("min_price_gold").over(w)
    with_prev = rows.select(
        *SERIES,
        "total_quantity",
        "min_price_gold",
        F.when(adjacent, prev_q).alias("prev_q"),
        F.when(adjacent, prev_p).alias("prev_p"),
        F.coalesce(adjacent, F.lit(False)).alias("adjacent"),
    )
    q_change = F.when(F.col("adjacent"), F.col("total_quantity") - F.col("prev_q"))
    p_change = F.when(F.col("adjacent"), (F.col("min_price_gold") - F.col("prev_p")).cast(money.GOLD_TYPE))
    return with_prev.select(
        *SERIES,
        q_change.cast("long").alias("quantity_change"),
        money.safe_ratio(q_change, "prev_q").alias("quantity_change_pct"),
        p_change.alias("price_change"),
        money.safe_ratio(p_change, "prev_p").alias("price_change_pct"),
    )


def is_shock(rise: float = config.SHOCK_RISE, drop: float = config.SHOCK_DROP) -> Column:
    """Whether the minimum price rose by ``rise`` or more while supply fell by ``drop`` or more.

    Both are compared at nine decimals, so that a change of exactly the
    threshold counts although its binary fraction may lie just beside it.
    """
    return (F.round("price_change_pct", 9) >= F.lit(rise)) & (F.round("quantity_change_pct", 9) <= F.lit(-drop))


def supply_shock(mart: DataFrame, rise: float = config.SHOCK_RISE, drop: float = config.SHOCK_DROP) -> DataFrame:
    """Hours where the minimum price rose by at least ``rise`` while supply
    fell by at least ``drop`` (fractions of the previous hour).
    """
    return hour_over_hour(mart).where(is_shock(rise, drop)).select(*SERIES, "price_change_pct", "quantity_change_pct")


def market_kpis(mart: DataFrame) -> DataFrame:
    """Headline figures: items, snapshots, first and last snapshot, listings."""
    rows = mart_rows(mart)
    return rows.agg(
        F.count_distinct("item_id").cast("long").alias("n_items"),
        F.count_distinct("snapshot_timestamp").cast("long").alias("n_snapshots"),
        F.min("snapshot_timestamp").alias("first_snapshot"),
        F.max("snapshot_timestamp").alias("last_snapshot"),
        F.sum("listing_count").cast("long").alias("total_listings"),
    )


def _local(zone: str) -> Column:
    return local_wall_clock("snapshot_timestamp", zone).alias("local_time")


def price_trend(mart: DataFrame, zone: str = config.LOCAL_FIXED_OFFSET) -> DataFrame:
    """Minimum price per item over dashboard local time."""
    return mart_rows(mart).select(*SERIES, _local(zone), "min_price_gold")


def supply_trend(mart: DataFrame, zone: str = config.LOCAL_FIXED_OFFSET) -> DataFrame:
    """Supply and listing count per item over dashboard local time."""
    return mart_rows(mart).select(*SERIES, _local(zone), "total_quantity", "listing_count")


def volatility_trend(mart: DataFrame, zone: str = config.LOCAL_FIXED_OFFSET) -> DataFrame:
    """Unsmoothed volatility with each item's mean CV for comparison."""
    return mart_rows(mart).select(
        *SERIES,
        _local(zone),
        "price_stddev",
        "price_cv",
        F.avg("price_cv").over(_item_window()).alias("item_mean_cv"),
    )


def pearson(x: Column, y: Column, window: WindowSpec) -> Column:
    """Pearson correlation over the rows of ``window`` where both are present.

    NULL with fewer than two such rows or when either side is constant
    (instead of a division by zero).
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    den = F.stddev_samp(xs).over(window) * F.stddev_samp(ys).over(window)
    return F.when(den > 0, F.covar_samp(xs, ys).over(window) / den)


def price_vs_volume(mart: DataFrame) -> DataFrame:
    """Price and supply points per item with their correlation."""
    rows = mart_rows(mart).select(
        *SERIES, F.col("min_price_gold").cast("double").alias("min_price_gold"), "total_quantity"
    )
    corr = pearson(F.col("min_price_gold"), F.col("total_quantity").cast("double"), _item_window())
    return rows.withColumn("item_corr", corr)


def local_time_dst_trend(mart: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    """Price and supply in a region's local time, daylight saving applied."""
    local = local_wall_clock("snapshot_timestamp", zone)
    offset = (F.unix_micros(local.cast("timestamp")) - F.unix_micros("snapshot_timestamp")) / F.lit(60_000_000)
    return mart_rows(mart).select(
        *SERIES,
        local.alias("local_time"),
        offset.cast("int").alias("utc_offset_minutes"),
        "min_price_gold",
        "total_quantity",
    )


def item_daily_summary(mart: DataFrame, zone: str = config.LOCAL_FIXED_OFFSET) -> DataFrame:
    """Daily roll-up per item in the dashboard's local day."""
    rows = mart_rows(mart).withColumn("local_day", F.to_date(local_wall_clock("snapshot_timestamp", zone)))
    return rows.groupBy("item_id", "local_day").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("min_price_gold").alias("low_price_gold"),
        F.avg(F.col("min_price_gold").cast("double")).alias("avg_min_price_gold"),
        F.max("total_quantity").alias("max_total_quantity"),
        F.avg("price_cv").alias("mean_cv"),
    )


def item_volatility_rank(mart: DataFrame, zone: str = config.LOCAL_FIXED_OFFSET) -> DataFrame:
    """Items by their mean volatility on each local day, 1 for the most volatile.

    Means are exact decimals, so equal ones share a rank whatever the order
    of their terms. An item without a volatility that day has no rank.
    """
    rows = mart_rows(mart).withColumn("local_day", F.to_date(local_wall_clock("snapshot_timestamp", zone)))
    total = F.sum(F.col("price_cv").cast("decimal(20,4)")).cast("decimal(20,4)")
    n = F.nullif(F.count("price_cv"), F.lit(0)).cast("decimal(10,0)")
    means = rows.groupBy("local_day", "item_id").agg((total / n).alias("mean"))
    place = F.rank().over(Window.partitionBy("local_day").orderBy(F.desc_nulls_last("mean")))
    return means.select(
        "local_day",
        "item_id",
        F.col("mean").cast("double").alias("mean_cv"),
        F.when(F.col("mean").isNotNull(), place).alias("volatility_rank"),
    )


def listing_lifetimes(listings: DataFrame) -> DataFrame:
    """How long each stored listing stayed listed, and how much of it sold.

    One partial aggregate per auction id: first and last snapshot, with
    the row values at each end picked by ``min_by``/``max_by``.
    """
    first = F.min_by(F.struct("item_id", "quantity", "unit_price"), "snapshot_timestamp")
    last = F.max_by(F.col("quantity"), "snapshot_timestamp")
    agg = listings.groupBy("auction_id").agg(
        first.alias("f"),
        F.min("snapshot_timestamp").alias("first_seen"),
        F.max("snapshot_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        last.alias("last_quantity"),
    )
    return agg.select(
        "auction_id",
        F.col("f.item_id").alias("item_id"),
        "first_seen",
        "last_seen",
        "n_snapshots",
        F.col("f.quantity").alias("first_quantity"),
        "last_quantity",
        F.col("f.unit_price").alias("unit_price"),
    )


def supply_drop_effect(mart: DataFrame, max_lag: int = 6) -> DataFrame:
    """Correlation of each item's supply changes with its price changes some hours later.

    A supply change is paired with the price change of the hour exactly ``lag``
    hours later; hours without one form no pair. NULL with fewer than two
    pairs or when either side never changes its value. A negative value means
    that prices rise after supply falls.
    """
    changes = hour_over_hour(mart).withColumn("hour", hour_of("snapshot_timestamp"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    supply = changes.where("quantity_change_pct IS NOT NULL").select("item_id", "hour", F.col("quantity_change_pct").alias("x"), lags)
    supply = supply.withColumn("hour", F.timestamp_add("HOUR", "lag", "hour"))
    price = changes.where("price_change_pct IS NOT NULL").select("item_id", "hour", F.col("price_change_pct").alias("y"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    spread = F.stddev_samp("x") * F.stddev_samp("y")
    found = supply.join(price, ["item_id", "hour"]).groupBy("item_id", "lag").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.when(varied, F.covar_samp("x", "y") / spread).alias("change_corr")
    )
    every = changes.select("item_id").distinct().select("item_id", lags)
    return every.join(found, ["item_id", "lag"], "left").select(
        "item_id", "lag", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "change_corr"
    )
