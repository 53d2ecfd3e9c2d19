"""Data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics import session as sess
from listing_analytics.operators import quality as q
from listing_analytics.plans.staging import compute_mart
from listing_analytics.sources.tables import Tables


def mart_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's not-null and key-uniqueness tests."""
    return q.mart_data_tests(compute_mart(spark, folder))


def raw_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """The listing table's declared constraints."""
    sess.configure(spark)
    return q.raw_constraint_check(Tables(spark, folder).auction_listings)


def source_freshness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Age of the newest stored snapshot now (or at ``as_of``)."""
    sess.configure(spark)
    return q.source_freshness(Tables(spark, folder).auction_listings, as_of)


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly listing counts with missing hours marked."""
    sess.configure(spark)
    return q.snapshot_gaps(Tables(spark, folder).auction_listings)


def basket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Basket items without listings per analysed snapshot."""
    sess.configure(spark)
    t = Tables(spark, folder)
    return q.basket_coverage(t.auction_listings, t.basket_items)


def quantity_overflow_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored quantities beyond 32 bits."""
    sess.configure(spark)
    return q.quantity_overflow_check(Tables(spark, folder).auction_listings)


def lookup_name_check(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-kept names against the catalogue and the basket."""
    sess.configure(spark)
    t = Tables(spark, folder)
    return q.lookup_name_check(t.item_lookup, t.item_catalogue, t.basket_items)


def daily_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, late loads, missing values and outliers of every stored day."""
    sess.configure(spark)
    t = Tables(spark, folder)
    return q.daily_quality_report(t.auction_listings, t.basket_items)
