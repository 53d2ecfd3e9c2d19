-- Per item: stored, cleaned and staged rows and rows dropped on each side.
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
),
raw AS (SELECT item_id, count(*) AS n_raw FROM auction_listings GROUP BY item_id),
cln AS (SELECT item_id, count(*) AS n_cleaned, count(*) FILTER (WHERE side IS NULL) AS n_staged,
               count(*) FILTER (WHERE side = 'low') AS dropped_low,
               count(*) FILTER (WHERE side = 'high') AS dropped_high
        FROM judged GROUP BY item_id)
SELECT r.item_id, r.n_raw::BIGINT AS n_raw, coalesce(c.n_cleaned, 0)::BIGINT AS n_cleaned,
       coalesce(c.n_staged, 0)::BIGINT AS n_staged, coalesce(c.dropped_low, 0)::BIGINT AS dropped_low,
       coalesce(c.dropped_high, 0)::BIGINT AS dropped_high
FROM raw r LEFT JOIN cln c USING (item_id)
