"""Property tests: the fence and mart against a brute-force Python version."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listing_analytics.operators import mart
from listing_analytics.schemas import LISTING

TS = dt.datetime(2026, 7, 15, 0, 3, 11, tzinfo=dt.timezone.utc)


def quantile(sorted_prices, p):
    pos = Fraction(p) * (len(sorted_prices) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_prices) - 1)
    return sorted_prices[lo] + (sorted_prices[hi] - sorted_prices[lo]) * (pos - lo)


def brute_force(groups):
    """Expected mart rows (item, min gold, count, stddev) with exact fractions."""
    out = {}
    for item, prices in groups.items():
        s = sorted(prices)
        q1, q3 = quantile(s, Fraction(1, 4)), quantile(s, Fraction(3, 4))
        iqr = q3 - q1
        lo = max(q1 - Fraction(3, 2) * iqr, q1 / 10)
        hi = q3 + Fraction(3, 2) * iqr
        kept = [p for p in prices if lo <= p <= hi]
        sd = statistics.stdev([p / 10000 for p in kept]) if len(kept) > 1 else None
        out[item] = (Decimal(min(kept)) / 10000, len(kept), sd)
    return out


prices = st.lists(st.integers(min_value=0, max_value=5_000_000), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(min_value=1, max_value=4), prices, min_size=1, max_size=3))
def test_mart_matches_brute_force(spark, groups):
    rows = []
    for item, ps in groups.items():
        for p in ps:
            rows.append((len(rows) + 1, TS, len(rows) + 1, item, 1, p, TS))
    df = spark.createDataFrame(rows, LISTING)
    lookup = spark.createDataFrame([], "item_id int, item_name string")
    got = {r.item_id: r for r in mart.item_snapshot_mart(df, lookup).collect()}
    want = brute_force(groups)
    # With non-negative prices no group is ever emptied by the fence.
    assert set(got) == set(want)
    for item, (min_gold, n, sd) in want.items():
        r = got[item]
        assert r.min_price_gold == min_gold
        assert r.listing_count == n
        if sd is None:
            assert r.price_stddev is None
        else:
            assert abs(r.price_stddev - round(sd, 4)) <= 1.5e-4
