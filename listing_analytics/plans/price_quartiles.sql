-- Exact interpolated Q1 and Q3 of copper price per item and snapshot.
SELECT item_id, snapshot_timestamp, count(*)::BIGINT AS n_listings,
       quantile_cont(unit_price, 0.25)::DOUBLE AS q1, quantile_cont(unit_price, 0.75)::DOUBLE AS q3
FROM auction_listings
WHERE item_id IS NOT NULL AND unit_price IS NOT NULL AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
GROUP BY item_id, snapshot_timestamp
