-- NULL counts of the mart's required columns.
WITH m AS (
WITH cleaned AS (
    SELECT *
    FROM auction_listings
    WHERE item_id IS NOT NULL
      AND unit_price IS NOT NULL
      AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
),
quartiles AS (
    SELECT item_id, snapshot_timestamp,
           quantile_cont(unit_price, 0.25)::DECIMAL(24, 2) AS q1,
           quantile_cont(unit_price, 0.75)::DECIMAL(24, 2) AS q3
    FROM cleaned
    GROUP BY item_id, snapshot_timestamp
),
staged AS (
    SELECT c.auction_id, c.item_id, c.snapshot_timestamp,
           (c.unit_price::DECIMAL(38, 4) / 10000)::DECIMAL(19, 4) AS unit_price_gold,
           c.quantity::INTEGER AS quantity
    FROM cleaned c
    JOIN quartiles q USING (item_id, snapshot_timestamp)
    WHERE c.unit_price <= q.q3 + 1.5 * (q.q3 - q.q1)
      AND c.unit_price >= greatest(q.q1 - 1.5 * (q.q3 - q.q1), 0.1 * q.q1)
),
aggregated AS (
    SELECT item_id, snapshot_timestamp,
           min(unit_price_gold) AS min_price_gold,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT auction_id)::BIGINT AS listing_count,
           stddev_samp(unit_price_gold::DOUBLE) AS sd
    FROM staged
    GROUP BY item_id, snapshot_timestamp
)
SELECT a.item_id, l.item_name, a.snapshot_timestamp, a.min_price_gold,
       a.total_quantity, a.listing_count,
       round(a.sd, 4) AS price_stddev,
       round(a.sd / nullif(a.min_price_gold::DOUBLE, 0), 4) AS price_cv
FROM aggregated a
LEFT JOIN item_lookup l ON a.item_id = l.item_id
)
SELECT 'item_id' AS "column", count(*) FILTER (WHERE item_id IS NULL) AS failures FROM m
UNION ALL SELECT 'snapshot_timestamp', count(*) FILTER (WHERE snapshot_timestamp IS NULL) FROM m
UNION ALL SELECT 'min_price_gold', count(*) FILTER (WHERE min_price_gold IS NULL) FROM m
