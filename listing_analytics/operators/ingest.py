"""Idempotent ingest of landed polls into the stored listing history.

The listing key is (snapshot_timestamp, auction_id). A key already stored
is never changed. Among new offers of one key the first offered wins:
earliest landed_at, then smallest payload_id, then array position. Offers
are dealt to tasks by their key and then reduced (``min`` of an ordered
struct). Few keys repeat, so reducing them before that would only cost
memory in the tasks that read the documents, which can be few.
Only stored keys of the touched snapshots are read for the anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators import payloads as pl
from listing_analytics.schemas import LISTING_COLUMNS

KEY = ["snapshot_timestamp", "auction_id"]


def basket_offers(
    payloads: DataFrame | None,
    basket: DataFrame,
    poll_table: DataFrame | None = None,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """Basket listings of accepted polls, one row per offered element.

    ``accepted`` may pass ``accepted_listings`` already computed, which makes
    ``payloads`` needless. Columns:
    snapshot_timestamp, auction_id, item_id, quantity, unit_price,
    landed_at, payload_id, pos, fetched_at.
    """
    if accepted is None:
        accepted = pl.accepted_listings(payloads, basket, poll_table)
    rows = accepted.where("in_basket")
    return rows.select(
        *KEY, "item_id", "quantity", "unit_price", "landed_at", "payload_id", "pos", "fetched_at"
    )


def first_offers(
    offers: DataFrame, columns: tuple[str, ...] = ("item_id", "quantity", "unit_price", "payload_id", "fetched_at")
) -> DataFrame:
    """The first offer of each key, with ``columns``: earliest landed_at, payload_id, pos."""
    order = ["landed_at", "payload_id", "pos"]
    first = F.min(F.struct(*order, *(c for c in columns if c not in order))).alias("o")
    return offers.repartition(*KEY).groupBy(*KEY).agg(first).select(*KEY, *(F.col(f"o.{c}").alias(c) for c in columns))


def stored_keys_of(existing: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stored rows of the given ``snapshots``, those that the offers touch.

    These times are few (one per poll); a semi join against
    them (and against their dates, when the store is date-partitioned)
    prunes the stored table before the key join.
    """
    touched = snapshots.select("snapshot_timestamp").distinct()
    if "snapshot_date" in existing.columns:
        dates = touched.select(F.to_date("snapshot_timestamp").alias("snapshot_date")).distinct()
        existing = existing.join(dates, "snapshot_date", "left_semi")
    return existing.join(touched, "snapshot_timestamp", "left_semi")


def new_rows(offers: DataFrame, *existing: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """First offers whose key is in none of the ``existing`` tables, stamped with the load time.

    ``snapshots`` may name the snapshot times of all offers, such as the accepted
    polls, so that they needn't be gathered from the offers themselves.
    """
    snapshots = offers if snapshots is None else snapshots
    stored = reduce(DataFrame.union, (stored_keys_of(table, snapshots).select(*KEY) for table in existing))
    fresh = first_offers(offers).join(stored, KEY, "left_anti")
    return fresh.withColumn("loaded_at", F.current_timestamp()).select(
        *LISTING_COLUMNS, "payload_id", "fetched_at"
    )


def ingest_summary(
    payloads: DataFrame | None,
    basket: DataFrame,
    poll_table: DataFrame | None = None,
    accepted_rows: DataFrame | None = None,
) -> DataFrame:
    """Per accepted poll: basket listings and items before deduplication.

    n_rows counts basket elements over the poll's distinct documents,
    repeats included; n_items counts distinct basket items; basket_size is
    the number of tracked items. A poll without basket listings reports 0.
    With both ``poll_table`` and ``accepted_rows``, ``payloads`` is needless.
    """
    if poll_table is None:
        poll_table = pl.polls(payloads, basket)
    accepted = poll_table.where("accepted").select(pl.POLL, "snapshot_timestamp")
    if accepted_rows is None:
        accepted_rows = pl.accepted_listings(payloads, basket, poll_table)
    # Copies of a document agree, so an element counts for one item only.
    element = [pl.POLL, "payload_id", "pos"]
    per_item = (
        accepted_rows.where("in_basket")
        .select(*element, "item_id")
        .repartition(*element)
        .groupBy(pl.POLL, "item_id")
        .agg(F.count_distinct("payload_id", "pos").alias("n_rows"))
    )
    counts = per_item.groupBy(pl.POLL).agg(F.sum("n_rows").alias("n_rows"), F.count("item_id").alias("n_items"))
    basket_size = basket.select(F.count_distinct("item_id")).scalar()
    zero = F.lit(0).cast("long")
    return accepted.join(counts, pl.POLL, "left").select(
        pl.POLL,
        "snapshot_timestamp",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_items", zero).alias("n_items"),
        basket_size.cast("long").alias("basket_size"),
    )


def conflicting_listings(payloads: DataFrame, basket: DataFrame, existing: DataFrame) -> DataFrame:
    """Keys offered twice or more, or offered and already stored.

    n_offers counts offered elements (each distinct document once);
    n_versions counts distinct (item_id, quantity, unit_price) among the
    offers and the stored row, NULLs equal; in_table says the key is stored.
    """
    poll_table = pl.polls(payloads, basket)
    offers = basket_offers(payloads, basket, poll_table)
    version = F.struct("item_id", "quantity", "unit_price").alias("version")
    offered = offers.select(*KEY, version, "payload_id", "pos")
    # Stored rows have no position in a document, so they add a version but no offer.
    stored = stored_keys_of(existing, poll_table.where("accepted")).select(
        *KEY, version, F.lit(None).cast("long").alias("payload_id"), F.lit(None).cast("int").alias("pos")
    )
    # Copies of a document agree, so an offered element has one version only.
    per_version = offered.union(stored).repartition(*KEY).groupBy(*KEY, "version").agg(
        F.count_distinct("payload_id", "pos").alias("n_offers"), F.max(F.col("pos").isNull()).alias("in_table")
    )
    per_key = per_version.groupBy(*KEY).agg(
        F.sum("n_offers").alias("n_offers"), F.count(F.lit(1)).alias("n_versions"), F.max("in_table").alias("in_table")
    )
    return per_key.where("n_offers >= 2 or (n_offers = 1 and in_table)")


def ingest_reconcile(payloads: DataFrame, basket: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored listings against the offers of accepted polls, per offered snapshot.

    missing: offered, but not stored at that time; extra: stored without an offer;
    changed: stored with an item, quantity and price that no offer of the listing
    had, NULLs being equal. Offers and stored rows are first reduced to one row per
    version of a listing, so repeated documents and replays cost no further work.
    """
    poll_table = pl.polls(payloads, basket)
    columns = [*KEY, "item_id", "quantity", "unit_price"]
    offers = basket_offers(payloads, basket, poll_table).select(*columns, F.lit(True).alias("is_offer"))
    stored = stored_keys_of(listings, poll_table.where("accepted")).select(*columns, F.lit(False).alias("is_offer"))
    versions = offers.union(stored).repartition(*KEY).groupBy(*columns).agg(
        F.bool_or("is_offer").alias("offered"), F.bool_or(~F.col("is_offer")).alias("stored")
    )
    ids = versions.groupBy(*KEY).agg(
        F.bool_or("offered").alias("offered"),
        F.bool_or("stored").alias("stored"),
        F.bool_or(F.col("offered") & F.col("stored")).alias("same"),
    )
    counts = ids.groupBy("snapshot_timestamp").agg(
        F.count_if("offered").alias("offered"),
        F.count_if("stored").alias("stored"),
        F.count_if(F.col("offered") & ~F.col("stored")).alias("missing"),
        F.count_if(~F.col("offered") & F.col("stored")).alias("extra"),
        F.count_if(F.col("offered") & F.col("stored") & ~F.col("same")).alias("changed"),
    )
    return counts.where("offered > 0")
