"""Data-quality checks. Each returns a DataFrame so results can be stored
or asserted on; none collects listing data to the driver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics import config
from listing_analytics.functions import text
from listing_analytics.functions.timefmt import hour_of, whole_seconds_between
from listing_analytics.operators.fence import outlier_listings

INT_MAX = 2_147_483_647
INT_MIN = -2_147_483_648


def constraint_tests(
    df: DataFrame,
    not_null: list[str],
    unique: dict[str, list[str]],
    label: str = "test",
) -> DataFrame:
    """Declared constraints as failure counts, one row per test.

    ``not_null_<col>`` counts rows where the column is NULL; each entry of
    ``unique`` counts key values held by more than one row. Columns:
    ``label``, failures, status ('pass' when failures is 0, else 'fail').
    All NULL counts are one aggregate; each uniqueness test is one grouped
    count, combined map-side.
    """
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null]
    )
    for name, cols in unique.items():
        repeated = df.groupBy(*cols).count().where(F.col("count") > 1).select(F.count(F.lit(1)))
        counts = counts.withColumn(name, repeated.scalar())
    names = [f"not_null_{c}" for c in not_null] + list(unique)
    long_form = counts.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot(
        [], names, label, "failures"
    )
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return long_form.select(label, "failures", status.alias("status"))


def mart_data_tests(mart: DataFrame) -> DataFrame:
    """The mart's declared tests: three not-null checks and the key."""
    return constraint_tests(
        mart,
        ["item_id", "snapshot_timestamp", "min_price_gold"],
        {"unique_item_id_snapshot_timestamp": ["item_id", "snapshot_timestamp"]},
    )


def raw_constraint_check(listings: DataFrame) -> DataFrame:
    """The listing table's declared constraints, which files don't enforce."""
    return constraint_tests(
        listings,
        ["snapshot_timestamp", "auction_id", "item_id", "loaded_at"],
        {"unique_snapshot_auction": ["snapshot_timestamp", "auction_id"], "unique_id": ["id"]},
        label="check",
    )


def source_freshness(
    listings: DataFrame,
    as_of: Column | datetime | None = None,
    warn_after: int = config.FRESHNESS_WARN_SECONDS,
    error_after: int = config.FRESHNESS_ERROR_SECONDS,
) -> DataFrame:
    """Age of the newest snapshot at ``as_of`` (default: now).

    'pass' up to ``warn_after`` seconds, 'warn' up to ``error_after``,
    'error' beyond, and 'error' for an empty table.
    """
    as_of = F.current_timestamp() if as_of is None else as_of if isinstance(as_of, Column) else F.lit(as_of)
    newest = listings.agg(F.max("snapshot_timestamp").alias("max_snapshot"))
    age = whole_seconds_between(as_of, F.col("max_snapshot"))
    status = (
        F.when(F.col("age_seconds").isNull(), F.lit("error"))
        .when(F.col("age_seconds") <= warn_after, F.lit("pass"))
        .when(F.col("age_seconds") <= error_after, F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return newest.withColumn("age_seconds", age).select("max_snapshot", "age_seconds", status.alias("status"))


def snapshot_gaps(listings: DataFrame) -> DataFrame:
    """Listings and snapshots per UTC hour from the first to the last hour.

    Hours without any row are reported with 0 and ``missing``; nothing is
    filled in. The hour range is generated from one global min/max row.
    """
    hourly = (
        listings.withColumn("hour", hour_of("snapshot_timestamp"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("snapshot_timestamp").alias("snapshots"),
        )
    )
    span = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    zero = F.lit(0).cast("long")
    return hours.join(hourly, "hour", "left").select(
        "hour",
        F.coalesce("listings", zero).alias("listings"),
        F.coalesce("snapshots", zero).alias("snapshots"),
        F.col("listings").isNull().alias("missing"),
    )


def daily_quality_report(
    listings: DataFrame,
    basket: DataFrame,
    cutoff=config.ANALYSIS_CUTOFF,
    warn_after: int = config.FRESHNESS_WARN_SECONDS,
    error_after: int = config.FRESHNESS_ERROR_SECONDS,
) -> DataFrame:
    """One row per UTC day from the first to the last stored snapshot, days without rows included.

    Listings are reduced to a row per snapshot once; days, gaps and missing
    hours come from these few rows. A day's longest gap reaches back to the
    snapshot before each of its own, which may lie days earlier: only the last
    snapshot of every day is carried along the calendar. ``status`` is 'error'
    for a day without rows or with a gap beyond ``error_after`` seconds, 'warn'
    beyond ``warn_after``, else 'pass'.
    """
    tracked = F.array_contains(basket_ids(basket), F.col("item_id"))
    snapshots = (
        listings.withColumn("tracked", F.coalesce(tracked, F.lit(False)))
        .groupBy("snapshot_timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("quantity").isNull()).alias("null_quantities"),
            F.count_if(F.col("unit_price").isNull()).alias("null_prices"),
            F.count_if(~F.col("tracked")).alias("untracked_rows"),
            # At most the basket.
            F.collect_set(F.when(F.col("tracked"), F.col("item_id"))).alias("items"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .withColumn("day", F.to_date("snapshot_timestamp"))
    )
    in_day = Window.partitionBy("day").orderBy("snapshot_timestamp")
    gap = F.unix_micros("snapshot_timestamp") - F.unix_micros(F.lag("snapshot_timestamp").over(in_day))
    delay = F.unix_micros("loaded_at") - F.unix_micros("snapshot_timestamp")
    days = (
        snapshots.withColumn("gap", gap)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            *(F.sum(c).alias(c) for c in ("n_rows", "null_quantities", "null_prices", "untracked_rows")),
            F.min("n_rows").alias("smallest_snapshot"),
            F.size(F.array_distinct(F.flatten(F.collect_list("items")))).alias("present_items"),
            F.max("gap").alias("gap"),
            F.max(delay).alias("delay"),
            F.min("snapshot_timestamp").alias("first"),
            F.max("snapshot_timestamp").alias("last"),
        )
    )
    span = snapshots.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    missing = snapshot_gaps(snapshots).where("missing").groupBy(F.to_date("hour").alias("day")).agg(F.count(F.lit(1)).alias("missing_hours"))
    outliers = outlier_listings(listings, cutoff).groupBy(F.to_date("snapshot_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("outliers"))
    rows = calendar.join(days, "day", "left").join(missing, "day", "left").join(outliers, "day", "left")
    # One row per day of the history.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    since = F.unix_micros("first") - F.unix_micros(F.last("last", ignorenulls=True).over(earlier))
    rows = rows.withColumn("longest", F.greatest("gap", since))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    def seconds(micros: str) -> Column:
        return (F.col(micros) / F.lit(1_000_000)).cast("long")

    status = (
        F.when(F.col("n_rows").isNull() | (F.col("longest") > error_after * 1_000_000), "error")
        .when(F.col("longest") > warn_after * 1_000_000, "warn")
        .otherwise("pass")
    )
    return rows.select(
        "day",
        count("snapshots"),
        count("missing_hours"),
        count("n_rows"),
        F.col("smallest_snapshot").cast("long").alias("smallest_snapshot"),
        count("null_quantities"),
        count("null_prices"),
        count("untracked_rows"),
        count("outliers"),
        (F.coalesce(F.size(basket_ids(basket)), F.lit(0)) - F.coalesce("present_items", F.lit(0))).cast("long").alias("missing_items"),
        seconds("longest").alias("longest_gap_seconds"),
        seconds("delay").alias("max_load_delay_seconds"),
        status.alias("status"),
    )


def basket_ids(basket: DataFrame) -> Column:
    """The tracked ids as one array value (a scalar subquery)."""
    ids = basket.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    return ids.select(F.sort_array(F.collect_set("item_id"))).scalar()


def basket_coverage(listings: DataFrame, basket: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """Per analysed snapshot, the basket items with no stored listing.

    Per snapshot, the present basket items (at most the basket size) are
    gathered and subtracted from the basket; the rest are exploded.
    """
    analysed = listings.where(F.col("snapshot_timestamp") >= F.lit(cutoff))
    tracked = analysed.join(basket.select("item_id").distinct(), "item_id", "left_semi")
    present = analysed.select("snapshot_timestamp").distinct().join(
        tracked.groupBy("snapshot_timestamp").agg(F.collect_set("item_id").alias("present")),
        "snapshot_timestamp",
        "left",
    )
    missing = F.array_except(basket_ids(basket), F.coalesce("present", F.array().cast("array<int>")))
    return present.select("snapshot_timestamp", F.explode(missing).alias("item_id"))


def quantity_overflow_check(listings: DataFrame, cutoff=config.ANALYSIS_CUTOFF) -> DataFrame:
    """Stored quantities beyond 32 bits, which make the staging cast fail.

    ``in_scope`` marks rows the staging model would cast: a price present
    and a snapshot at or after the cutoff.
    """
    q = F.col("quantity")
    return listings.where((q > INT_MAX) | (q < INT_MIN)).select(
        "id",
        "snapshot_timestamp",
        "auction_id",
        "item_id",
        "quantity",
        (F.col("unit_price").isNotNull() & (F.col("snapshot_timestamp") >= F.lit(cutoff))).alias("in_scope"),
    )


def catalogue_names(catalogue: DataFrame, ids: DataFrame, locale: str = config.NAME_LOCALE) -> DataFrame:
    """(item_id, catalogue_name) for the given ids, read from the catalogue.

    The ids are a small side; the catalogue is filtered by a broadcast semi
    join before anything else touches it.
    """
    return catalogue.join(ids.select("item_id").distinct(), "item_id", "left_semi").select(
        "item_id", text.locale_name("name", locale).alias("catalogue_name")
    )


def lookup_name_check(lookup: DataFrame, catalogue: DataFrame, basket: DataFrame) -> DataFrame:
    """Compare hand-kept names with the catalogue and the basket.

    One row per lookup row, plus one per basket item without a lookup row
    (status 'no_lookup_row'). Lookup rows are 'not_in_catalogue', 'same',
    'case_or_space' (equal after lower-casing and trimming) or 'different'.
    """
    ids = lookup.select("item_id").unionByName(basket.select("item_id"))
    names = catalogue_names(catalogue, ids)
    counts = lookup.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = lookup.select("item_id", "item_name").join(counts, "item_id", "left")
    missing = (
        basket.select("item_id")
        .distinct()
        .join(lookup.select("item_id"), "item_id", "left_anti")
        .select("item_id", F.lit(None).cast("string").alias("item_name"), F.lit(0).cast("long").alias("_n"))
    )
    both = rows.unionByName(missing).join(names, "item_id", "left")
    status = (
        F.when(F.col("_n") == 0, F.lit("no_lookup_row"))
        .when(F.col("catalogue_name").isNull(), F.lit("not_in_catalogue"))
        .when(F.col("item_name") == F.col("catalogue_name"), F.lit("same"))
        .when(text.normalized("item_name") == text.normalized("catalogue_name"), F.lit("case_or_space"))
        .otherwise(F.lit("different"))
    )
    return both.select(
        "item_id", "item_name", "catalogue_name", status.alias("status"), (F.col("_n") > 1).alias("repeated_id")
    )
