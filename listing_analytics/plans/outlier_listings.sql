-- Cleaned listings removed by the fence, with side and bounds in gold.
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
),
judged AS (
    SELECT c.*, b.lower_bound, b.upper_bound,
           CASE WHEN c.unit_price < b.lower_bound THEN 'low'
                WHEN c.unit_price > b.upper_bound THEN 'high' END AS side
    FROM cleaned c JOIN bounds b USING (item_id, snapshot_timestamp)
)
SELECT snapshot_timestamp, auction_id, item_id, unit_price, side,
       lower_bound::DOUBLE / 10000 AS lower_bound_gold, upper_bound::DOUBLE / 10000 AS upper_bound_gold
FROM judged
WHERE side IS NOT NULL
