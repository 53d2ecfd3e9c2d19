-- Every cleaned listing with its group's fence bounds in gold.
WITH cleaned AS (
    SELECT * FROM auction_listings WHERE item_id IS NOT NULL AND unit_price IS NOT NULL AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
),
quartiles AS (
    SELECT item_id, snapshot_timestamp,
           quantile_cont(unit_price, 0.25)::DECIMAL(24, 2) AS q1, quantile_cont(unit_price, 0.75)::DECIMAL(24, 2) AS q3
    FROM cleaned GROUP BY item_id, snapshot_timestamp
),
bounds AS (
    SELECT *, greatest(q1 - 1.5 * (q3 - q1), 0.1 * q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles
)
SELECT c.snapshot_timestamp, c.auction_id, c.item_id,
       (c.unit_price::DECIMAL(38, 4) / 10000)::DECIMAL(19, 4) AS unit_price_gold,
       b.lo::DOUBLE / 10000 AS lower_bound_gold, b.hi::DOUBLE / 10000 AS upper_bound_gold,
       c.unit_price >= b.lo AND c.unit_price <= b.hi AS survives
FROM cleaned c JOIN bounds b USING (item_id, snapshot_timestamp)
