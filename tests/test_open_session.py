from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from listing_analytics.functions.timefmt import parse_http_date
from listing_analytics.operators import quality, trends
from listing_analytics.plans import staging


def write_listings(spark, folder, hour: int) -> None:
    """Five made-up listings of one snapshot, as another job would add them."""
    time = F.to_timestamp(F.lit(f"2026-08-01 {hour:02d}:00:00"))
    rows = spark.range(5).select(
        (F.col("id") + 10 * hour).alias("id"), time.alias("snapshot_timestamp"), F.col("id").alias("auction_id"), F.lit(7).alias("item_id"),
        F.lit(1).cast("long").alias("quantity"), (F.col("id") + 10_000).alias("unit_price"), time.alias("loaded_at"),
    )
    rows.write.mode("append").parquet(f"{folder}/auction_listings.parquet")


def test_new_snapshots_show_in_an_open_session(spark, tmp_path):
    write_listings(spark, tmp_path, 1)
    assert staging.staged_listings(spark, str(tmp_path)).count() == 5
    write_listings(spark, tmp_path, 2)
    assert staging.staged_listings(spark, str(tmp_path)).count() == 10


def test_price_rise_of_exactly_the_threshold_is_a_shock(spark):
    rows = [(1, "x", datetime(2026, 8, 1, 1), 3.0, 100), (1, "x", datetime(2026, 8, 1, 2), 3.6, 10)]
    mart = spark.createDataFrame(rows, "item_id int, item_name string, snapshot_timestamp timestamp, min_price_gold double, total_quantity long")
    mart = mart.withColumn("min_price_gold", F.col("min_price_gold").cast("decimal(19,4)"))
    for name in ("price_stddev", "price_cv"):
        mart = mart.withColumn(name, F.lit(0.0))
    mart = mart.withColumn("listing_count", F.lit(1).cast("long"))
    assert trends.supply_shock(mart, rise=0.2, drop=0.5).count() == 1
    assert trends.supply_shock(mart, rise=0.21, drop=0.5).count() == 0


def test_freshness_takes_a_datetime(spark):
    listings = spark.createDataFrame([(datetime(2026, 8, 1),)], "snapshot_timestamp timestamp")
    assert quality.source_freshness(listings, datetime(2026, 8, 1, 0, 1)).first().age_seconds == 60


def test_header_with_an_unknown_weekday_is_malformed(spark):
    headers = spark.createDataFrame([("Xyz, 14 Jul 2026 00:03:11 GMT",), ("Tue, 14 Jul 2026 00:03:11 GMT",)], "h string")
    assert [r[0] is None for r in headers.select(parse_http_date("h")).collect()] == [True, False]
