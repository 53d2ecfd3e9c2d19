"""Dashboard datasets and long-range summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics import config
from listing_analytics import session as sess
from listing_analytics.operators import approx
from listing_analytics.operators import fence as fence_ops
from listing_analytics.operators import ranks, supply
from listing_analytics.operators import trends
from listing_analytics.plans.staging import compute_mart
from listing_analytics.sources.tables import Tables


def hour_over_hour(spark: SparkSession, folder: str) -> DataFrame:
    return trends.hour_over_hour(compute_mart(spark, folder))


def supply_shock(
    spark: SparkSession, folder: str, rise: float = config.SHOCK_RISE, drop: float = config.SHOCK_DROP
) -> DataFrame:
    return trends.supply_shock(compute_mart(spark, folder), rise, drop)


def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return trends.market_kpis(compute_mart(spark, folder))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.price_trend(compute_mart(spark, folder))


def supply_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.supply_trend(compute_mart(spark, folder))


def volatility_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.volatility_trend(compute_mart(spark, folder))


def price_vs_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trends.price_vs_volume(compute_mart(spark, folder))


def local_time_dst_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.local_time_dst_trend(compute_mart(spark, folder))


def item_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.item_daily_summary(compute_mart(spark, folder))


def listing_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    sess.configure(spark)
    return trends.listing_lifetimes(Tables(spark, folder).auction_listings)


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    sess.configure(spark)
    return approx.approx_price_quartiles(Tables(spark, folder).auction_listings)


def approx_daily_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    sess.configure(spark)
    return approx.approx_daily_price_percentiles(Tables(spark, folder).auction_listings)


def approx_listing_count(spark: SparkSession, folder: str) -> DataFrame:
    sess.configure(spark)
    return approx.approx_listing_count(Tables(spark, folder).auction_listings)


def approx_fence_mart(spark: SparkSession, folder: str) -> DataFrame:
    sess.configure(spark)
    t = Tables(spark, folder)
    return approx.approx_fence_mart(t.auction_listings, t.item_lookup)


def item_volatility_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Items ranked by mean volatility per local day."""
    return trends.item_volatility_rank(compute_mart(spark, folder))


def price_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Units on offer up to every price, and what buying them all would cost."""
    sess.configure(spark)
    return supply.price_ladder(fence_ops.staged_listings(Tables(spark, folder).auction_listings))


def price_history_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Price levels of each item over the whole history, to tell whether today's price is cheap."""
    sess.configure(spark)
    return ranks.price_history_levels(Tables(spark, folder).auction_listings)


def supply_flow(spark: SparkSession, folder: str) -> DataFrame:
    """New, vanished and changed supply between consecutive snapshots."""
    sess.configure(spark)
    return supply.supply_flow(Tables(spark, folder).auction_listings)


def sales_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each item sold between snapshots, and their value."""
    sess.configure(spark)
    t = Tables(spark, folder)
    return supply.sales_volume(t.auction_listings, t.listing_time_left)


def supply_drop_effect(spark: SparkSession, folder: str, max_lag: int = 6) -> DataFrame:
    """Whether an item's price changes follow its supply changes, and how many hours later."""
    return trends.supply_drop_effect(compute_mart(spark, folder), max_lag)
