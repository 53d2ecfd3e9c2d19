"""Publishing of the dashboard's datasets under names that outlive the session.

Each dataset is written as a new Parquet extract, and a view in the catalogue is then
pointed at it. Replacing a view is one step for the catalogue: a query that runs
meanwhile ends on the old extract, the next one sees the new rows alone, and none finds
the name missing. Names last as long as the catalogue does: with a shared metastore,
for every client of it; in a session without one, for all sessions of the application.
Extracts of earlier runs stay in the shared folder until someone clears it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics import session as sess
from listing_analytics.operators import fence as fence_ops
from listing_analytics.operators import mart as mart_ops
from listing_analytics.operators import trends
from listing_analytics.sources.tables import Tables

DATABASE = "dashboard"
#: Datasets that are computed from the mart, one or more for each dashboard page.
SERIES = {
    "market_kpis": trends.market_kpis,
    "price_trend": trends.price_trend,
    "supply_trend": trends.supply_trend,
    "volatility_trend": trends.volatility_trend,
    "price_vs_volume": trends.price_vs_volume,
}
STAGED, MART = "staged_listings", "item_snapshot_mart"
DATASETS = [STAGED, MART, *SERIES]


def publish(df: DataFrame, database: str, name: str) -> DataFrame:
    """Write ``df`` and make it the content of ``database.name``; returns the stored rows."""
    spark = df.sparkSession
    path = sess.new_work_dir(spark, f"{database}-{name}")
    df.write.parquet(path)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{path}`")
    return spark.read.schema(df.schema).parquet(path)


def publish_dashboard(listings: DataFrame, lookup: DataFrame, database: str = DATABASE) -> None:
    """Compute and publish all DATASETS from one state of the stored history.

    Listings are staged once, the mart comes from the staged extract and every
    series from the stored mart.
    """
    spark = listings.sparkSession
    sess.configure(spark)
    location = os.path.join(sess.checkpoint_root(spark), f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    staged = publish(fence_ops.staged_listings(listings), database, STAGED)
    mart = publish(mart_ops.name_items(mart_ops.snapshot_aggregates(staged), lookup), database, MART)
    for name, series in SERIES.items():
        publish(series(mart), database, name)


def published_datasets(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Rows and latest snapshot of every published dataset, read through its name."""
    counts = []
    for name in DATASETS:
        latest = "last_snapshot" if name == "market_kpis" else "snapshot_timestamp"
        rows = spark.sql(f"SELECT * FROM `{database}`.`{name}`")
        counts.append(rows.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("n_rows"), F.max(latest).alias("last_snapshot")))
    result = counts[0]
    for count in counts[1:]:
        result = result.unionByName(count)
    return result.select("dataset", "n_rows", "last_snapshot")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard's datasets, then report on them from another session."""
    sess.configure(spark)
    t = Tables(spark, folder)
    publish_dashboard(t.auction_listings, t.item_lookup)
    return published_datasets(sess.configure(spark.newSession()))
