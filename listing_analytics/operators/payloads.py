"""Landed poll documents: scan, profile, flatten and judge whole polls.

A document is one row with an array of listings. A poll is every document
sharing ``fetched_at``; a document landed twice is one document. Listings
are exploded inside the scan task (no shuffle). Document copies are
collapsed where it matters: scalar per-document columns are deduplicated
before any array is touched, and listing counts use distinct
(payload_id, pos).
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import timefmt

POLL = "fetched_at"
# In documents kept in parts: the position of a part's first listing in the document.
FIRST_POS = "first_pos"

REASON_BROKEN = "broken_text"
REASON_MALFORMED = "malformed_header"
REASON_MISSING_ITEM = "missing_item_id"
REASON_MISSING_ID = "missing_listing_id"


def documents(payloads: DataFrame) -> DataFrame:
    """One row per distinct document with its header verdict, no arrays.

    Columns: payload_id, fetched_at, landed_at, last_modified,
    header_status, snapshot_timestamp (NULL for a malformed header),
    n_listings (0 when ``auctions`` is NULL), broken (the text could not be
    read; false for documents that didn't come as text), plus the first
    listing's fields for profiling.
    """
    first = F.get(F.col("auctions"), 0)
    broken = F.coalesce("broken", F.lit(False)) if "broken" in payloads.columns else F.lit(False)
    docs = payloads.select(
        "payload_id",
        "fetched_at",
        "landed_at",
        "last_modified",
        F.coalesce(F.size("auctions"), F.lit(0)).cast("long").alias("n_listings"),
        broken.alias("broken"),
        first.getField("id").alias("first_auction_id"),
        first.getField("item").getField("id").alias("first_item_id"),
        first.getField("quantity").alias("first_quantity"),
        first.getField("unit_price").alias("first_unit_price"),
    ).dropDuplicates(["payload_id"])
    return docs.withColumns(
        {
            "header_status": timefmt.header_status("last_modified"),
            "snapshot_timestamp": timefmt.snapshot_time("last_modified", "fetched_at"),
        }
    )


def payload_scan(payloads: DataFrame) -> DataFrame:
    """Each distinct document with its snapshot time and header status."""
    return documents(payloads).select(
        "payload_id",
        "fetched_at",
        "landed_at",
        "last_modified",
        "snapshot_timestamp",
        "header_status",
        "n_listings",
    )


def payload_profile(payloads: DataFrame) -> DataFrame:
    """Header, listing count and first listing of each distinct document."""
    return documents(payloads).select(
        "payload_id",
        "last_modified",
        "n_listings",
        "first_auction_id",
        "first_item_id",
        "first_quantity",
        "first_unit_price",
    )


def exploded(payloads: DataFrame) -> DataFrame:
    """One row per listing element of every document row (copies included).

    Rows may be parts of documents, each with the position of its first listing.
    Columns: payload_id, fetched_at, landed_at, last_modified, pos,
    auction_id, item_id, quantity, unit_price, time_left, item_missing
    (the element, its item or the item's id is NULL).
    """
    first = F.coalesce(FIRST_POS, F.lit(0)) if FIRST_POS in payloads.columns else F.lit(0)
    rows = payloads.select(
        "payload_id",
        "fetched_at",
        "landed_at",
        "last_modified",
        first.alias(FIRST_POS),
        F.posexplode("auctions").alias("pos", "a"),
    )
    a = F.col("a")
    return rows.select(
        "payload_id",
        "fetched_at",
        "landed_at",
        "last_modified",
        (F.col("pos") + F.col(FIRST_POS)).cast("int").alias("pos"),
        a.getField("id").alias("auction_id"),
        a.getField("item").getField("id").alias("item_id"),
        a.getField("quantity").alias("quantity"),
        a.getField("unit_price").alias("unit_price"),
        a.getField("time_left").alias("time_left"),
        a.getField("item").getField("id").isNull().alias("item_missing"),
    )


def payload_flatten(payloads: DataFrame) -> DataFrame:
    """One row per listing of every distinct document, with its position.

    No basket filter and no deduplication of listings: repeated elements
    stay. Snapshot time comes from the document's own header.
    """
    rows = exploded(payloads).dropDuplicates(["payload_id", "pos"])
    return rows.select(
        "payload_id",
        "pos",
        "fetched_at",
        timefmt.snapshot_time("last_modified", "fetched_at").alias("snapshot_timestamp"),
        "auction_id",
        "item_id",
        "quantity",
        "unit_price",
        "time_left",
    )


def basket_flags(basket: DataFrame) -> DataFrame:
    """Distinct tracked ids with ``in_basket`` = true."""
    ids = basket.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return ids.withColumn("in_basket", F.lit(True))


def with_basket_flag(listings: DataFrame, basket: DataFrame) -> DataFrame:
    """Add ``in_basket``: the listing's item is a tracked item."""
    out = listings.join(basket_flags(basket), "item_id", "left")
    return out.withColumn("in_basket", F.coalesce("in_basket", F.lit(False)))


def polls(payloads: DataFrame, basket: DataFrame) -> DataFrame:
    """``polls_of`` for landed documents."""
    return polls_of(documents(payloads), exploded(payloads), basket)


def polls_of(docs: DataFrame, listings: DataFrame, basket: DataFrame) -> DataFrame:
    """One row per poll with its snapshot time and verdict.

    ``docs`` and ``listings`` are the documents and their listings, as
    ``documents`` and ``exploded`` give them. A poll is rejected whole when
    the text of a document is broken; else when a header is neither absent,
    empty nor an HTTP date; else when any listing lacks its item id; else
    when a basket listing lacks its own id. Columns: fetched_at,
    snapshot_timestamp (NULL when rejected), header_snapshot (the time the
    header names, also for a rejected poll; NULL when malformed), reason
    (NULL when accepted), accepted, n_documents, n_listings, landed_at
    (earliest).
    """
    per_doc = docs.groupBy(POLL).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("n_listings").cast("long").alias("n_listings"),
        F.max("broken").alias("_broken"),
        F.max((F.col("header_status") == timefmt.HEADER_MALFORMED).cast("int")).alias("_bad_header"),
        F.min("snapshot_timestamp").alias("snapshot_timestamp"),
        F.min("landed_at").alias("landed_at"),
    )
    listing_flags = (
        with_basket_flag(listings, basket)
        .groupBy(POLL)
        .agg(
            F.max(F.col("item_missing").cast("int")).alias("_no_item"),
            F.max((F.col("in_basket") & F.col("auction_id").isNull()).cast("int")).alias("_no_id"),
        )
    )
    joined = per_doc.join(listing_flags, POLL, "left")
    reason = (
        F.when(F.col("_broken"), F.lit(REASON_BROKEN))
        .when(F.col("_bad_header") == 1, F.lit(REASON_MALFORMED))
        .when(F.col("_no_item") == 1, F.lit(REASON_MISSING_ITEM))
        .when(F.col("_no_id") == 1, F.lit(REASON_MISSING_ID))
    )
    return joined.select(
        POLL,
        F.when(reason.isNull(), F.col("snapshot_timestamp")).alias("snapshot_timestamp"),
        F.col("snapshot_timestamp").alias("header_snapshot"),
        reason.alias("reason"),
        reason.isNull().alias("accepted"),
        "n_documents",
        "n_listings",
        "landed_at",
    )


def rejected_polls(payloads: DataFrame, basket: DataFrame) -> DataFrame:
    """Quarantine report: each rejected poll with its reason."""
    return (
        polls(payloads, basket)
        .where(~F.col("accepted"))
        .select(POLL, "reason", "n_documents", "n_listings")
    )


def accepted_listings(payloads: DataFrame, basket: DataFrame, poll_table: DataFrame | None = None) -> DataFrame:
    """Every listing of an accepted poll, stamped with the poll's snapshot time.

    Copies of a document stay; consumers aggregate them away.
    Columns: those of ``exploded`` plus snapshot_timestamp and in_basket.
    """
    if poll_table is None:
        poll_table = polls(payloads, basket)
    return accepted_of(exploded(payloads), basket, poll_table)


def accepted_of(listings: DataFrame, basket: DataFrame, poll_table: DataFrame) -> DataFrame:
    """``accepted_listings`` for listings in the shape of ``exploded``."""
    ok = poll_table.where("accepted").select(POLL, "snapshot_timestamp")
    return with_basket_flag(listings, basket).join(ok, POLL, "inner")


def replayed_snapshots(payloads: DataFrame) -> DataFrame:
    """Snapshot times returned by two or more polls (stalls or re-runs).

    Uses headers only; polls with a malformed header are ignored.
    """
    return replays_of_documents(documents(payloads))


def replays_of_documents(docs: DataFrame) -> DataFrame:
    """``replayed_snapshots`` over the output of ``documents``."""
    per_poll = (
        docs
        .groupBy(POLL)
        .agg(
            F.min("snapshot_timestamp").alias("snapshot_timestamp"),
            F.max((F.col("header_status") == timefmt.HEADER_MALFORMED).cast("int")).alias("_bad"),
        )
        .where(F.col("_bad") == 0)
    )
    return (
        per_poll.groupBy("snapshot_timestamp")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.min(POLL).alias("first_fetched_at"),
            F.max(POLL).alias("last_fetched_at"),
        )
        .where(F.col("polls") >= 2)
    )
