"""Single steps of the pipeline as jobs, for inspection and audit.

Each step is also part of a larger job; here it runs alone over the given
tables so its output can be checked or stored on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics import config
from listing_analytics import session as sess
from listing_analytics.functions.money import copper_to_gold
from listing_analytics.operators import catalogue as cat
from listing_analytics.operators import fence as fence_ops
from listing_analytics.operators import ingest as ingest_ops
from listing_analytics.operators import payloads as pl
from listing_analytics.plans.staging import compute_mart
from listing_analytics.schemas import LISTING_COLUMNS
from listing_analytics.sources.tables import Tables


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored listing table with its declared columns and types."""
    sess.configure(spark)
    return Tables(spark, folder).auction_listings.select("id", *LISTING_COLUMNS)


def basket_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Listings of every landed document whose item is tracked."""
    sess.configure(spark)
    t = Tables(spark, folder)
    basket = t.basket_items.select("item_id").distinct()
    return pl.payload_flatten(t.poll_payloads).join(basket, "item_id", "left_semi").select(
        "payload_id", "pos", "fetched_at", "snapshot_timestamp", "auction_id", "item_id",
        "quantity", "unit_price", "time_left",
    )


def null_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with an item and a price; a NULL quantity stays."""
    sess.configure(spark)
    listings = Tables(spark, folder).auction_listings
    return listings.where(F.col("item_id").isNotNull() & F.col("unit_price").isNotNull()).select(
        "id", *LISTING_COLUMNS
    )


def cutoff_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows at or after the analysis cutoff."""
    sess.configure(spark)
    listings = Tables(spark, folder).auction_listings
    return listings.where(F.col("snapshot_timestamp") >= F.lit(config.ANALYSIS_CUTOFF)).select(
        "id", *LISTING_COLUMNS
    )


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows in the staging projection, before the fence."""
    sess.configure(spark)
    return fence_ops.staged_columns(fence_ops.clean_listings(Tables(spark, folder).auction_listings))


def price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated Q1 and Q3 of copper price per item and snapshot."""
    sess.configure(spark)
    cleaned = fence_ops.clean_listings(Tables(spark, folder).auction_listings)
    quart = fence_ops.price_quartiles(cleaned)
    return quart.select(
        *fence_ops.GROUP,
        F.col("n_listings").cast("long").alias("n_listings"),
        F.col("p0").cast("double").alias("q1"),
        F.col("p1").cast("double").alias("q3"),
    )


def bounds_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned listing with its group's fence bounds, in gold."""
    sess.configure(spark)
    cleaned = fence_ops.clean_listings(Tables(spark, folder).auction_listings)
    rows = fence_ops.with_bounds(cleaned, fence_ops.iqr_bounds(cleaned))
    gold = config.COPPER_PER_GOLD
    return rows.select(
        "snapshot_timestamp",
        "auction_id",
        "item_id",
        copper_to_gold("unit_price").alias("unit_price_gold"),
        (F.col("lower_bound") / F.lit(gold)).cast("double").alias("lower_bound_gold"),
        (F.col("upper_bound") / F.lit(gold)).cast("double").alias("upper_bound_gold"),
        F.col("fence_side").isNull().alias("survives"),
    )


def raw_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Basket listings of accepted polls in the stored table's shape.

    One row per offered element, with the stored types and a load time;
    deduplication against the stored table is the ingest's next step.
    """
    sess.configure(spark)
    t = Tables(spark, folder)
    offers = ingest_ops.basket_offers(t.poll_payloads, t.basket_items)
    return offers.select(
        "snapshot_timestamp",
        "auction_id",
        "item_id",
        "quantity",
        "unit_price",
        F.current_timestamp().alias("loaded_at"),
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the mart's required columns."""
    mart = compute_mart(spark, folder)
    cols = ["item_id", "snapshot_timestamp", "min_price_gold"]
    counts = mart.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column", "failures")


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Mart keys (item_id, snapshot_timestamp) held by more than one row."""
    mart = compute_mart(spark, folder)
    return (
        mart.groupBy("item_id", "snapshot_timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def search_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 highest-id catalogue hits per wanted name, with their rank."""
    sess.configure(spark)
    t = Tables(spark, folder)
    hits = cat.search_hits(t.wanted_names, t.item_catalogue)
    return hits.select("name", F.col("rank").cast("int").alias("rank"), "item_id", "item_name", "exact")


def best_exact_match(spark: SparkSession, folder: str) -> DataFrame:
    """The highest exact-name id per wanted name that has one."""
    sess.configure(spark)
    t = Tables(spark, folder)
    hits = cat.search_hits(t.wanted_names, t.item_catalogue)
    return hits.where("exact").groupBy("name").agg(F.max("item_id").alias("item_id"))


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """For names without an exact hit, the 5 highest-id hits, one per row."""
    sess.configure(spark)
    t = Tables(spark, folder)
    hits = cat.search_hits(t.wanted_names, t.item_catalogue)
    exact = hits.where("exact").select("name").distinct()
    return (
        hits.join(exact, "name", "left_anti")
        .where(F.col("rank") <= config.CANDIDATE_COUNT)
        .select("name", F.col("rank").cast("int").alias("rank"), "item_id", "item_name")
    )


def snapshot_time(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot time of every poll as its header names it, with the verdict."""
    sess.configure(spark)
    t = Tables(spark, folder)
    return pl.polls(t.poll_payloads, t.basket_items).select(
        "fetched_at", "header_snapshot", "accepted", "reason"
    )
