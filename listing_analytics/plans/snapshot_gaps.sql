-- Listings and snapshots per UTC hour, first to last hour, gaps marked.
WITH hourly AS (
    SELECT date_trunc('hour', snapshot_timestamp) AS hour, count(*) AS listings,
           count(DISTINCT snapshot_timestamp) AS snapshots
    FROM auction_listings GROUP BY 1
),
hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hourly
)
SELECT h.hour, coalesce(c.listings, 0)::BIGINT AS listings, coalesce(c.snapshots, 0)::BIGINT AS snapshots,
       c.listings IS NULL AS missing
FROM hours h LEFT JOIN hourly c USING (hour)
