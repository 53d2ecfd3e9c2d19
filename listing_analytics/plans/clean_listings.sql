-- Cleaned rows in the staging projection, before the fence.
SELECT auction_id, item_id, (unit_price::DECIMAL(38, 4) / 10000)::DECIMAL(19, 4) AS unit_price_gold,
       quantity::INTEGER AS quantity, snapshot_timestamp, date_trunc('hour', snapshot_timestamp) AS snapshot_hour
FROM auction_listings
WHERE item_id IS NOT NULL AND unit_price IS NOT NULL AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
