"""Data-quality checks, dashboard series and approximate aggregates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
import payload_rows as pr
from listing_analytics.operators import approx, fence, quality, trends
from listing_analytics.schemas import MART_COLUMNS
from listing_analytics.sources.tables import Tables

NEWEST = pr.t(10, 0, 0)


@pytest.mark.parametrize(
    "age,status",
    [(7200, "pass"), (7201, "warn"), (21600, "warn"), (21601, "error")],
)
def test_freshness_thresholds(spark, age, status):
    df = pr.history(spark, [(NEWEST, 1, 1, 1, 1)])
    as_of = F.lit(NEWEST + dt.timedelta(seconds=age))
    r = quality.source_freshness(df, as_of).collect()[0]
    assert (r.age_seconds, r.status) == (age, status)


def test_freshness_of_empty_table(spark):
    df = pr.history(spark, [(NEWEST, 1, 1, 1, 1)]).limit(0)
    r = quality.source_freshness(df, F.lit(NEWEST)).collect()[0]
    assert (r.max_snapshot, r.age_seconds, r.status) == (None, None, "error")


def test_gaps_and_coverage(spark):
    # 44 hourly snapshots drifting by seconds, with hour 20 missing.
    start = pr.t(0, 3, 30)
    snaps = [start + dt.timedelta(hours=h) - dt.timedelta(seconds=h // 2) for h in range(44) if h != 20]
    df = pr.history(spark, [(ts, i, 1, 1, 100) for i, ts in enumerate(snaps)])
    gaps = quality.snapshot_gaps(df).collect()
    assert len(gaps) == 44
    assert [(g.hour.day, g.hour.hour) for g in gaps if g.missing] == [(14, 20)]
    basket = pr.basket(spark, [1, 2])
    covered = quality.basket_coverage(df, basket, cutoff=pr.t(0)).collect()
    assert {r.item_id for r in covered} == {2} and len(covered) == 43


def test_constraint_checks_find_planted_faults(spark):
    df = pr.history(spark, [(NEWEST, 1, 1, 1, 1), (NEWEST, 1, 2, 1, 1)]).withColumn(
        "loaded_at", F.when(F.col("item_id") == 2, F.lit(None)).otherwise(F.col("loaded_at"))
    )
    checks = {r.check: (r.failures, r.status) for r in quality.raw_constraint_check(df).collect()}
    assert checks["unique_snapshot_auction"] == (1, "fail")
    assert checks["not_null_loaded_at"] == (1, "fail")
    assert checks["unique_id"] == (0, "pass")


def mart_of(spark, rows):
    data = [(1, "One", ts, Decimal(p), q, 1, None, cv) for ts, p, q, cv in rows]
    schema = "item_id int, item_name string, snapshot_timestamp timestamp, min_price_gold decimal(19,4), " \
             "total_quantity bigint, listing_count bigint, price_stddev double, price_cv double"
    return spark.createDataFrame(data, schema).select(*MART_COLUMNS)


def test_changes_are_null_across_a_gap(spark):
    m = mart_of(spark, [
        (pr.t(18, 3, 7), "10", 100, 0.1),
        (pr.t(19, 3, 6), "13", 70, None),
        (pr.t(23, 3, 5), "20", 50, 0.3),
    ])
    rows = trends.hour_over_hour(m).orderBy("snapshot_timestamp").collect()
    assert rows[0].quantity_change is None and rows[2].price_change is None
    assert (rows[1].quantity_change, rows[1].price_change) == (-30, Decimal("3"))
    assert rows[1].quantity_change_pct == pytest.approx(-0.3)
    assert rows[1].price_change_pct == pytest.approx(0.3)
    shocks = trends.supply_shock(m).collect()
    assert [(r.snapshot_timestamp.hour) for r in shocks] == [19]
    vol = trends.volatility_trend(m).collect()
    assert [r.item_mean_cv for r in vol] == [pytest.approx(0.2)] * 3
    local = trends.price_trend(m).orderBy("snapshot_timestamp").collect()[0].local_time
    assert local == dt.datetime(2026, 7, 14, 11, 3, 7)
    dst = trends.local_time_dst_trend(m).collect()[0]
    assert dst.utc_offset_minutes == -420


def test_correlation_of_constant_series_is_null(spark):
    m = mart_of(spark, [(pr.t(h), "10", 100 + h, None) for h in range(3)])
    assert {r.item_corr for r in trends.price_vs_volume(m).collect()} == {None}


def test_approximate_percentiles_within_one_percent(spark):
    folder = oracle.data_dir("sf0.01")
    listings = Tables(spark, folder).auction_listings
    est = approx.approx_price_quartiles(listings)
    cleaned = fence.clean_listings(listings)
    # Brute force: every price of each group with its rank range.
    ranked = cleaned.groupBy(*fence.GROUP).agg(F.sort_array(F.collect_list("unit_price")).alias("prices"))
    joined = est.join(ranked, fence.GROUP).collect()
    assert joined
    for r in joined:
        n = len(r.prices)
        slack = max(1, int(0.01 * n))
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(r.prices) if v == value]
            assert ranks and min(abs(i - target) for i in ranks) <= slack + 1


def test_approximate_distinct_counts_within_five_percent(spark):
    folder = oracle.data_dir("sf0.01")
    listings = Tables(spark, folder).auction_listings
    exact = listings.withColumn("day", F.to_date("snapshot_timestamp")).groupBy("item_id", "day").agg(
        F.count_distinct("auction_id").alias("exact")
    )
    for r in approx.approx_listing_count(listings).join(exact, ["item_id", "day"]).collect():
        assert abs(r.approx_listings - r.exact) <= 0.05 * r.exact


def test_fence_plan_does_not_shuffle_listings(spark):
    folder = oracle.data_dir("sf0.01")
    staged = fence.staged_listings(Tables(spark, folder).auction_listings)
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_approximate_fence_mart_stays_close_to_exact(spark):
    from listing_analytics.operators import mart

    folder = oracle.data_dir("sf0.01")
    t = Tables(spark, folder)
    exact = {(r.item_id, r.snapshot_timestamp, r.item_name): r for r in mart.item_snapshot_mart(t.auction_listings, t.item_lookup).collect()}
    rough = {(r.item_id, r.snapshot_timestamp, r.item_name): r for r in approx.approx_fence_mart(t.auction_listings, t.item_lookup).collect()}
    # The sketch returns observed prices instead of interpolating, so in a
    # small group a bound can move by one price step: a few listings near a
    # bound may fall on the other side. No group is emptied or invented.
    assert set(rough) == set(exact)
    same = sum(1 for k in exact if rough[k].listing_count == exact[k].listing_count)
    assert same >= 0.8 * len(exact)
    for k in exact:
        assert abs(rough[k].listing_count - exact[k].listing_count) <= max(3, 0.2 * exact[k].listing_count)


def test_cutoff_and_columns_reach_the_scan(spark, capsys):
    folder = oracle.data_dir("sf0.01")
    staged = fence.staged_listings(Tables(spark, folder).auction_listings)
    capsys.readouterr()
    staged.explain("formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("GreaterThanOrEqual(snapshot_timestamp" in line for line in pushed)
    # The stored row id and load time are never read for staging.
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("loaded_at" not in line and "<id:" not in line and ",id:" not in line for line in schemas)
