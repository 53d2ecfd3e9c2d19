-- Superseded fence: cleaned listings at or below their group's 99th percentile.
WITH cleaned AS (
    SELECT *
    FROM auction_listings
    WHERE item_id IS NOT NULL
      AND unit_price IS NOT NULL
      AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
),
cut AS (SELECT item_id, snapshot_timestamp, quantile_cont(unit_price, 0.99)::DECIMAL(24, 4) AS p99
        FROM cleaned GROUP BY item_id, snapshot_timestamp)
SELECT c.auction_id, c.item_id, (c.unit_price::DECIMAL(38, 4) / 10000)::DECIMAL(19, 4) AS unit_price_gold,
       c.quantity::INTEGER AS quantity, c.snapshot_timestamp,
       date_trunc('hour', c.snapshot_timestamp) AS snapshot_hour
FROM cleaned c JOIN cut USING (item_id, snapshot_timestamp)
WHERE c.unit_price <= cut.p99
