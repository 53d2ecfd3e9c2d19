-- One row per UTC day of the stored history, over the result of outlier_listings.
WITH basket AS (SELECT DISTINCT item_id FROM basket_items WHERE item_id IS NOT NULL),
snapshots AS (
    SELECT snapshot_timestamp,
           epoch_us(snapshot_timestamp) - epoch_us(lag(snapshot_timestamp) OVER (ORDER BY snapshot_timestamp)) AS gap
    FROM (SELECT DISTINCT snapshot_timestamp FROM auction_listings)
),
sizes AS (SELECT snapshot_timestamp, count(*) AS n FROM auction_listings GROUP BY 1),
span AS (SELECT min(snapshot_timestamp) AS lo, max(snapshot_timestamp) AS hi FROM auction_listings),
days AS (SELECT unnest(generate_series(date_trunc('day', lo), date_trunc('day', hi), INTERVAL 1 DAY))::DATE AS day FROM span WHERE lo IS NOT NULL),
hours AS (SELECT unnest(generate_series(date_trunc('hour', lo), date_trunc('hour', hi), INTERVAL 1 HOUR)) AS hour FROM span WHERE lo IS NOT NULL),
gone AS (SELECT hour::DATE AS day FROM hours WHERE hour NOT IN (SELECT date_trunc('hour', snapshot_timestamp) FROM auction_listings)),
stored AS (
    SELECT snapshot_timestamp::DATE AS day,
           count(DISTINCT snapshot_timestamp) AS snapshots,
           count(*) AS n_rows,
           count(*) FILTER (quantity IS NULL) AS null_quantities,
           count(*) FILTER (unit_price IS NULL) AS null_prices,
           count(*) FILTER (item_id IS NULL OR item_id NOT IN (FROM basket)) AS untracked_rows,
           count(DISTINCT item_id) FILTER (item_id IN (FROM basket)) AS present,
           max(epoch_us(loaded_at) - epoch_us(snapshot_timestamp)) AS delay
    FROM auction_listings GROUP BY 1
),
gaps AS (SELECT snapshot_timestamp::DATE AS day, max(gap) AS gap FROM snapshots GROUP BY 1)
SELECT d.day,
       coalesce(s.snapshots, 0) AS snapshots,
       (SELECT count(*) FROM gone g WHERE g.day = d.day) AS missing_hours,
       coalesce(s.n_rows, 0) AS n_rows,
       (SELECT min(n) FROM sizes z WHERE z.snapshot_timestamp::DATE = d.day) AS smallest_snapshot,
       coalesce(s.null_quantities, 0) AS null_quantities,
       coalesce(s.null_prices, 0) AS null_prices,
       coalesce(s.untracked_rows, 0) AS untracked_rows,
       (SELECT count(*) FROM outlier_listings o WHERE o.snapshot_timestamp::DATE = d.day) AS outliers,
       (SELECT count(*) FROM basket) - coalesce(s.present, 0) AS missing_items,
       trunc(g.gap / 1000000)::BIGINT AS longest_gap_seconds,
       trunc(s.delay / 1000000)::BIGINT AS max_load_delay_seconds,
       CASE WHEN s.day IS NULL OR g.gap > 6 * 3600 * 1000000::BIGINT THEN 'error'
            WHEN g.gap > 2 * 3600 * 1000000::BIGINT THEN 'warn' ELSE 'pass' END AS status
FROM days d LEFT JOIN stored s USING (day) LEFT JOIN gaps g USING (day)
