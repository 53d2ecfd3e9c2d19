-- The stored listing table's declared constraints as failure counts.
SELECT "check", failures::BIGINT AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'not_null_snapshot_timestamp' AS "check", count(*) FILTER (WHERE snapshot_timestamp IS NULL) AS failures FROM auction_listings
    UNION ALL SELECT 'not_null_auction_id', count(*) FILTER (WHERE auction_id IS NULL) FROM auction_listings
    UNION ALL SELECT 'not_null_item_id', count(*) FILTER (WHERE item_id IS NULL) FROM auction_listings
    UNION ALL SELECT 'not_null_loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM auction_listings
    UNION ALL SELECT 'unique_snapshot_auction', count(*) FROM (
        SELECT snapshot_timestamp, auction_id FROM auction_listings GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'unique_id', count(*) FROM (
        SELECT id FROM auction_listings GROUP BY ALL HAVING count(*) > 1)
)
