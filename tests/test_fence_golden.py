"""Golden cases for the fence and the mart, with exact expected values.

Each case is one item at one snapshot on the analysis cutoff; prices are in
gold and every listing has quantity 10 unless stated. The expected values
follow from the quartile, fence and aggregate formulas with exact fractions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from listing_analytics.operators import fence, mart
from listing_analytics.schemas import LISTING

CUTOFF = dt.datetime(2026, 7, 14, 0, 3, 11, tzinfo=dt.timezone.utc)


def listings(spark, prices, quantity=10, item=1, ts=CUTOFF):
    rows = [
        (i + 1, ts, 1000 + i, item, quantity, None if p is None else int(round(Decimal(str(p)) * 10000)), ts)
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, LISTING)


def lookup(spark, rows=((1, "Item One"),)):
    return spark.createDataFrame(list(rows), "item_id int, item_name string")


# (prices, min gold, total quantity, listing count, stddev, cv)
CASES = {
    "near_zero_skewed": ([0.01, 39, 40, 41, 80, 120, 130, 900], Decimal("39"), 60, 6, 41.8378, 1.0728),
    "one_listing": ([12.5], Decimal("12.5"), 10, 1, None, None),
    "zero_iqr": ([10, 10, 10, 10, 10.01], Decimal("10"), 40, 4, 0.0, 0.0),
    "on_upper_bound": ([10, 20, 30, 40, 70], Decimal("10"), 50, 5, 23.0217, 2.3022),
    "zero_price": ([0, 0, 0], Decimal("0"), 30, 3, 0.0, None),
    "two_far_apart": ([1, 1000], Decimal("1000"), 10, 1, None, None),
    "iqr_above_floor": ([90, 100, 101, 102, 103], Decimal("100"), 40, 4, 1.2910, 0.0129),
    "on_the_floor": ([3.9, 39, 50, 80, 100], Decimal("3.9"), 50, 5, 37.2200, 9.5436),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_mart_golden(spark, case):
    prices, min_gold, qty, count, sd, cv = CASES[case]
    row = mart.item_snapshot_mart(listings(spark, prices), lookup(spark)).collect()
    assert len(row) == 1
    r = row[0]
    assert r.item_name == "Item One"
    assert r.min_price_gold == min_gold
    assert r.total_quantity == qty
    assert r.listing_count == count
    assert r.price_stddev == (None if sd is None else pytest.approx(sd, abs=1e-9))
    assert r.price_cv == (None if cv is None else pytest.approx(cv, abs=1e-9))


def test_null_quantities_and_unknown_item(spark):
    df = listings(spark, [5, 6, None], quantity=None, item=7)
    r = mart.item_snapshot_mart(df, lookup(spark)).collect()
    assert len(r) == 1
    r = r[0]
    assert r.item_name is None
    assert r.total_quantity is None
    assert r.listing_count == 2
    assert r.min_price_gold == Decimal("5")
    assert r.price_stddev == pytest.approx(0.7071)
    assert r.price_cv == pytest.approx(0.1414)


def test_bounds_of_skewed_group(spark):
    df = listings(spark, CASES["near_zero_skewed"][0])
    b = fence.bounds_in_gold(fence.iqr_bounds(fence.clean_listings(df))).collect()[0]
    assert (b.q1_price_gold, b.q3_price_gold) == (39.75, 122.5)
    assert b.lower_bound_gold == pytest.approx(3.975)
    assert b.upper_bound_gold == 246.625


def test_floor_compares_exactly(spark):
    # 3.9 equals 10% of Q1 = 39 exactly; a floating-point floor would drop it.
    staged = fence.staged_listings(listings(spark, CASES["on_the_floor"][0]))
    assert Decimal("3.9") in {r.unit_price_gold for r in staged.collect()}


def test_listing_before_cutoff_stays_out(spark):
    early = CUTOFF - dt.timedelta(seconds=1)
    df = listings(spark, [10, 11], ts=early)
    assert fence.staged_listings(df).count() == 0


def test_superseded_fences_reproduce_their_failures(spark):
    skewed = listings(spark, CASES["near_zero_skewed"][0])
    for variant in (fence.staged_upper_only, fence.staged_zero_floor):
        kept = {r.unit_price_gold for r in variant(skewed).collect()}
        assert Decimal("0.01") in kept
    assert Decimal("0.01") not in {r.unit_price_gold for r in fence.staged_listings(skewed).collect()}
    small = listings(spark, CASES["on_upper_bound"][0])
    kept = {r.unit_price_gold for r in fence.staged_p99(small).collect()}
    assert Decimal("70") not in kept
    assert Decimal("70") in {r.unit_price_gold for r in fence.staged_listings(small).collect()}


def test_outliers_and_reconcile_agree(spark):
    df = listings(spark, CASES["near_zero_skewed"][0]).unionByName(
        listings(spark, CASES["on_upper_bound"][0], item=2).withColumn("id", F.col("id") + 100)
    )
    sides = {(r.item_id, r.unit_price, r.side) for r in fence.outlier_listings(df).collect()}
    assert sides == {(1, 100, "low"), (1, 9_000_000, "high")}
    rec = {r.item_id: r for r in fence.row_count_reconcile(df).collect()}
    assert (rec[1].n_raw, rec[1].n_cleaned, rec[1].n_staged, rec[1].dropped_low, rec[1].dropped_high) == (8, 8, 6, 1, 1)
    assert (rec[2].n_staged, rec[2].dropped_low, rec[2].dropped_high) == (5, 0, 0)


def test_quantity_beyond_32_bits_fails_staging(spark):
    df = listings(spark, [10, 11], quantity=3_000_000_000)
    with pytest.raises(Exception):
        fence.staged_listings(df).collect()


def test_row_order_does_not_change_the_mart(spark):
    df = listings(spark, CASES["near_zero_skewed"][0])
    a = mart.item_snapshot_mart(df, lookup(spark)).collect()
    b = mart.item_snapshot_mart(df.orderBy(F.rand(7)).repartition(5), lookup(spark)).collect()
    assert a == b


def test_repeated_lookup_id_multiplies_rows(spark):
    names = lookup(spark, [(1, "Item One"), (1, "ITEM ONE ")])
    out = mart.item_snapshot_mart(listings(spark, [10, 11]), names)
    assert sorted(r.item_name for r in out.collect()) == ["ITEM ONE ", "Item One"]
