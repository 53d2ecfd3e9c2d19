-- Exact percentiles of each item's price over the whole analysed history, in gold.
SELECT item_id, count(*) AS n_listings,
       quantile_cont(unit_price::DOUBLE, 0.05) / 10000 AS p05_gold,
       quantile_cont(unit_price::DOUBLE, 0.25) / 10000 AS q1_gold,
       quantile_cont(unit_price::DOUBLE, 0.5) / 10000 AS median_gold,
       quantile_cont(unit_price::DOUBLE, 0.75) / 10000 AS q3_gold,
       quantile_cont(unit_price::DOUBLE, 0.95) / 10000 AS p95_gold
FROM auction_listings
WHERE item_id IS NOT NULL AND unit_price IS NOT NULL
  AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
GROUP BY item_id
