"""Explicit schemas of the pipeline's inputs and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

LISTING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("auction_id", T.LongType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TIME_LEFT = T.StructType([T.StructField("id", T.LongType()), T.StructField("time_left", T.StringType())])

AUCTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("item", T.StructType([T.StructField("id", T.IntegerType())])),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.LongType()),
        T.StructField("time_left", T.StringType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("auctions", T.ArrayType(AUCTION)),
    ]
)

CATALOGUE = T.StructType(
    [
        T.StructField("item_id", T.IntegerType()),
        T.StructField("name", T.MapType(T.StringType(), T.StringType())),
        T.StructField("quality", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)

BASKET = T.StructType([T.StructField("item_id", T.IntegerType())])

LOOKUP = T.StructType(
    [T.StructField("item_id", T.IntegerType()), T.StructField("item_name", T.StringType())]
)

TIER_PAIRS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("low_id", T.IntegerType()),
        T.StructField("high_id", T.IntegerType()),
    ]
)

WANTED_NAMES = T.StructType([T.StructField("name", T.StringType())])

TABLE_SCHEMAS = {
    "auction_listings": LISTING,
    "listing_time_left": TIME_LEFT,
    "poll_payloads": PAYLOAD,
    "item_catalogue": CATALOGUE,
    "basket_items": BASKET,
    "item_lookup": LOOKUP,
    "tier_pairs": TIER_PAIRS,
    "wanted_names": WANTED_NAMES,
}

# Columns of the stored listing table, in order.
LISTING_COLUMNS = ["snapshot_timestamp", "auction_id", "item_id", "quantity", "unit_price", "loaded_at"]

# Columns of the item snapshot mart, in order.
MART_COLUMNS = [
    "item_id",
    "item_name",
    "snapshot_timestamp",
    "min_price_gold",
    "total_quantity",
    "listing_count",
    "price_stddev",
    "price_cv",
]

STAGED_COLUMNS = [
    "auction_id",
    "item_id",
    "unit_price_gold",
    "quantity",
    "snapshot_timestamp",
    "snapshot_hour",
]
