"""Jobs over the stored listing table: staging, fence audit and the mart.

Each job takes a session and the folder holding the input tables, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics import session as sess
from listing_analytics.operators import fence as fence_ops
from listing_analytics.operators import mart as mart_ops
from listing_analytics.sources import store
from listing_analytics.sources.tables import Tables


def staged_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings inside their snapshot's floored IQR fence."""
    sess.configure(spark)
    return fence_ops.staged_listings(Tables(spark, folder).auction_listings)


def fence_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and fence bounds per item and snapshot, in gold."""
    sess.configure(spark)
    cleaned = fence_ops.clean_listings(Tables(spark, folder).auction_listings)
    return fence_ops.bounds_in_gold(fence_ops.iqr_bounds(cleaned))


def outlier_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings removed by the fence, with side and bounds."""
    sess.configure(spark)
    return fence_ops.outlier_listings(Tables(spark, folder).auction_listings)


def row_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item row counts at each staging step."""
    sess.configure(spark)
    return fence_ops.row_count_reconcile(Tables(spark, folder).auction_listings)


def fence_p99(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with the superseded 99th-percentile cut."""
    sess.configure(spark)
    return fence_ops.staged_p99(Tables(spark, folder).auction_listings)


def fence_upper_only(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with the superseded upper-bound-only fence."""
    sess.configure(spark)
    return fence_ops.staged_upper_only(Tables(spark, folder).auction_listings)


def fence_zero_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with the superseded zero-floored IQR fence."""
    sess.configure(spark)
    return fence_ops.staged_zero_floor(Tables(spark, folder).auction_listings)


def compute_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The item snapshot mart, computed lazily (not stored)."""
    sess.configure(spark)
    t = Tables(spark, folder)
    return mart_ops.item_snapshot_mart(t.auction_listings, t.item_lookup)


def item_snapshot_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, store it as a table and return the stored rows."""
    mart = compute_mart(spark, folder)
    path = sess.new_work_dir(spark, "item_snapshot_mart")
    store.write_mart(mart, path)
    return store.read_mart(spark, path)


STAGED_VIEW = "stg_auction_listings"
MART_VIEW = "fct_item_snapshot"


def model_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging and mart under stable names and return the mart's rows.

    The staging model is a view; the mart is written as a Parquet extract
    that dashboard clients can read without Spark, and its view reads that
    extract. The result is read back through the published mart name.
    """
    sess.configure(spark)
    t = Tables(spark, folder)
    staged = fence_ops.staged_listings(t.auction_listings)
    staged.createOrReplaceTempView(STAGED_VIEW)
    mart = mart_ops.name_items(mart_ops.snapshot_aggregates(spark.table(STAGED_VIEW)), t.item_lookup)
    path = sess.new_work_dir(spark, "mart_extract")
    store.write_mart(mart, path)
    store.read_mart(spark, path).createOrReplaceTempView(MART_VIEW)
    return spark.sql(f"SELECT * FROM {MART_VIEW}")
