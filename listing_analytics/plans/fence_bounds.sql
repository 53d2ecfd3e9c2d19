-- Quartiles and fence bounds per item and snapshot, in gold.
WITH cleaned AS (
    SELECT *
    FROM auction_listings
    WHERE item_id IS NOT NULL
      AND unit_price IS NOT NULL
      AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
),
quartiles AS (
    SELECT item_id, snapshot_timestamp, count(*) AS n_listings,
           quantile_cont(unit_price, 0.25)::DECIMAL(24, 2) AS q1,
           quantile_cont(unit_price, 0.75)::DECIMAL(24, 2) AS q3
    FROM cleaned
    GROUP BY item_id, snapshot_timestamp
),
bounds AS (
    SELECT *,
           greatest(q1 - 1.5 * (q3 - q1), 0.1 * q1) AS lower_bound,
           q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM quartiles
)
SELECT item_id, snapshot_timestamp, n_listings::BIGINT AS n_listings,
       q1::DOUBLE / 10000 AS q1_price_gold, q3::DOUBLE / 10000 AS q3_price_gold,
       lower_bound::DOUBLE / 10000 AS lower_bound_gold, upper_bound::DOUBLE / 10000 AS upper_bound_gold
FROM bounds
