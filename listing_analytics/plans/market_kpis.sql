-- Headline figures of the mart.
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
staged AS (
    SELECT auction_id, item_id,
           (unit_price::DECIMAL(38, 4) / 10000)::DECIMAL(19, 4) AS unit_price_gold,
           quantity::INTEGER AS quantity, snapshot_timestamp,
           date_trunc('hour', snapshot_timestamp) AS snapshot_hour
    FROM judged
    WHERE side IS NULL
),
aggregated AS (
    SELECT item_id, snapshot_timestamp,
           min(unit_price_gold) AS min_price_gold,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT auction_id)::BIGINT AS listing_count,
           stddev_samp(unit_price_gold::DOUBLE) AS sd
    FROM staged
    GROUP BY item_id, snapshot_timestamp
),
mart AS (
    SELECT item_id, snapshot_timestamp, min_price_gold, total_quantity, listing_count,
           round(sd, 4) AS price_stddev,
           round(sd / nullif(min_price_gold::DOUBLE, 0), 4) AS price_cv
    FROM aggregated
)
SELECT count(DISTINCT item_id)::BIGINT AS n_items, count(DISTINCT snapshot_timestamp)::BIGINT AS n_snapshots,
       min(snapshot_timestamp) AS first_snapshot, max(snapshot_timestamp) AS last_snapshot,
       sum(listing_count)::BIGINT AS total_listings
FROM mart
