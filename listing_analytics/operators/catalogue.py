"""Basket curation over an item catalogue: resolve names, look up and
confirm ids.

Name search is an equi-join on one word of the wanted name against the
catalogue's exploded words, followed by a containment filter for the other
words; only the highest-id hits per name are kept (a group limit that
Spark applies before the shuffle), so a common word cannot fan out into
an unbounded candidate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from listing_analytics import config
from listing_analytics.functions import text

MATCH = "MATCH"
UNSURE = "UNSURE"
MISS = "MISS"


def catalogue_words(catalogue: DataFrame, locale: str = config.NAME_LOCALE) -> DataFrame:
    """(item_id, item_name, words, word): one row per word of each name.

    Items without a name in ``locale`` are never hits and are dropped.
    """
    named = catalogue.select("item_id", text.locale_name("name", locale).alias("item_name")).where(
        F.col("item_name").isNotNull()
    )
    with_words = named.withColumn("words", text.words("item_name"))
    return with_words.select("item_id", "item_name", "words", F.explode("words").alias("word"))


def search_hits(
    wanted: DataFrame,
    catalogue: DataFrame,
    page_size: int = config.SEARCH_PAGE_SIZE,
    locale: str = config.NAME_LOCALE,
) -> DataFrame:
    """The ``page_size`` highest-id catalogue items containing every word of
    each wanted name. Columns: name, item_id, item_name, rank (1 = highest
    id), exact (names equal ignoring case, without trimming)."""
    names = wanted.select("name").where(F.col("name").isNotNull()).distinct()
    names = names.withColumn("wanted_words", text.words("name")).where(F.size("wanted_words") > 0)
    # The wanted names are the small side: broadcast, so a common word never
    # gathers its catalogue rows into one task.
    probe = names.withColumn("word", F.col("wanted_words")[0])
    hits = (
        catalogue_words(catalogue, locale)
        .join(probe, "word", "inner")
        .where(F.size(F.array_except("wanted_words", "words")) == 0)
        .select("name", "item_id", "item_name")
    )
    by_id = Window.partitionBy("name").orderBy(F.col("item_id").desc())
    return (
        hits.withColumn("rank", F.row_number().over(by_id))
        .where(F.col("rank") <= page_size)
        .withColumn("exact", text.equals_ignore_case("item_name", "name"))
    )


def name_resolve(
    wanted: DataFrame,
    catalogue: DataFrame,
    page_size: int = config.SEARCH_PAGE_SIZE,
    n_candidates: int = config.CANDIDATE_COUNT,
    locale: str = config.NAME_LOCALE,
) -> DataFrame:
    """Resolve each distinct wanted name as MATCH, UNSURE or MISS.

    MATCH takes the highest exact id among the kept hits; UNSURE lists the
    ``n_candidates`` highest-id hits as (item_id, name), highest first; MISS
    has no hit.
    """
    hits = search_hits(wanted, catalogue, page_size, locale)
    candidate = F.when(
        F.col("rank") <= n_candidates,
        F.struct(F.col("item_id"), F.col("item_name").alias("name")),
    )
    per_name = hits.groupBy("name").agg(
        F.max(F.when(F.col("exact"), F.col("item_id"))).alias("exact_id"),
        F.sort_array(F.collect_list(candidate), asc=False).alias("top"),
    )
    names = wanted.select("name").where(F.col("name").isNotNull()).distinct()
    joined = names.join(per_name, "name", "left")
    status = (
        F.when(F.col("exact_id").isNotNull(), F.lit(MATCH))
        .when(F.col("top").isNotNull(), F.lit(UNSURE))
        .otherwise(F.lit(MISS))
    )
    return joined.select(
        "name",
        status.alias("status"),
        F.col("exact_id").cast("int").alias("item_id"),
        F.when(status == UNSURE, F.col("top")).alias("candidates"),
    )


def basket_build(resolved: DataFrame) -> DataFrame:
    """The MATCH rows of ``name_resolve`` as a basket (name, item_id)."""
    return resolved.where(F.col("status") == MATCH).select("name", "item_id")


def tracked_ids(basket: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct ids of the basket and of both sides of every tier pair."""
    return (
        basket.select("item_id")
        .unionByName(pairs.select(F.col("low_id").alias("item_id")))
        .unionByName(pairs.select(F.col("high_id").alias("item_id")))
        .where(F.col("item_id").isNotNull())
        .distinct()
    )


def pair_id_union(pairs: DataFrame) -> DataFrame:
    """Distinct ids on either side of any tier pair."""
    return (
        pairs.select(F.explode(F.array("low_id", "high_id")).alias("item_id"))
        .where(F.col("item_id").isNotNull())
        .distinct()
    )


def item_detail_lookup(ids: DataFrame, catalogue: DataFrame, locale: str = config.NAME_LOCALE) -> DataFrame:
    """Name, quality and level per id; an unknown id gives found = false."""
    details = catalogue.join(ids, "item_id", "left_semi").select(
        "item_id",
        F.lit(True).alias("found"),
        text.locale_name("name", locale).alias("name"),
        "quality",
        "level",
    )
    return ids.join(details, "item_id", "left").select(
        "item_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "name",
        "quality",
        "level",
    )


def candidate_confirm(
    ids: DataFrame,
    catalogue: DataFrame,
    listings: DataFrame,
    listed_item_ids: DataFrame,
) -> DataFrame:
    """Whether each id exists in the catalogue and is actually traded.

    ``listed_item_ids`` holds item ids seen in landed documents (any poll).
    n_snapshots counts the id's distinct stored snapshots.
    """
    small = ids
    found = catalogue.join(small, "item_id", "left_semi").select("item_id", F.lit(True).alias("found"))
    stored = (
        listings.join(small, "item_id", "left_semi")
        .groupBy("item_id")
        .agg(F.count_distinct("snapshot_timestamp").alias("n_snapshots"))
    )
    landed = listed_item_ids.join(small, "item_id", "left_semi").distinct().withColumn("in_payload", F.lit(True))
    out = (
        ids.join(found, "item_id", "left")
        .join(stored, "item_id", "left")
        .join(landed, "item_id", "left")
    )
    return out.select(
        "item_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        (F.col("n_snapshots").isNotNull() | F.col("in_payload").isNotNull()).alias("traded"),
        F.coalesce("n_snapshots", F.lit(0)).cast("long").alias("n_snapshots"),
    )
