from __future__ import annotations

import uuid

import payload_rows as pr

from listing_analytics.plans import publish
from listing_analytics.session import configure

HOURS = [pr.t(h, day=15) for h in (1, 2, 3)]


def test_names_outlive_the_session_and_are_replaced_whole(spark):
    database = f"dashboard_{uuid.uuid4().hex[:8]}"
    rows = [(ts, 10 * h + a, 1 + a % 2, 5, 1000 + a) for h, ts in enumerate(HOURS) for a in range(6)]
    publish.publish_dashboard(pr.history(spark, rows), pr.lookup(spark), database)
    other = configure(spark.newSession())
    found = {r.dataset: (r.n_rows, r.last_snapshot) for r in publish.published_datasets(other, database).collect()}
    last = HOURS[-1].replace(tzinfo=None)
    assert found == {n: ({"staged_listings": 18, "market_kpis": 1}.get(n, 6), last) for n in publish.DATASETS}
    prices = other.sql(f"SELECT min(min_price_gold) AS low FROM {database}.price_trend WHERE item_id = 1").first()
    assert float(prices.low) == 0.1

    # A query planned before the next run still ends on the rows it was planned for.
    planned = other.table(f"{database}.staged_listings")
    publish.publish_dashboard(pr.history(spark, rows[:6]), pr.lookup(spark), database)
    assert planned.count() == 18
    assert {r.snapshot_timestamp for r in other.table(f"{database}.supply_trend").collect()} == {HOURS[0].replace(tzinfo=None)}

    publish.publish_dashboard(pr.history(spark, rows).limit(0), pr.lookup(spark), database)
    empty = {r.dataset: (r.n_rows, r.last_snapshot) for r in publish.published_datasets(other, database).collect()}
    assert empty == {n: (int(n == "market_kpis"), None) for n in publish.DATASETS}
