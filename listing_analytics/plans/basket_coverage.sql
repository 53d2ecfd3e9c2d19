-- Per analysed snapshot, basket items without a stored listing.
WITH snaps AS (
    SELECT DISTINCT snapshot_timestamp FROM auction_listings
    WHERE snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
)
SELECT s.snapshot_timestamp, b.item_id
FROM snaps s CROSS JOIN (SELECT DISTINCT item_id FROM basket_items WHERE item_id IS NOT NULL) b
WHERE NOT EXISTS (SELECT 1 FROM auction_listings a
                  WHERE a.snapshot_timestamp = s.snapshot_timestamp AND a.item_id = b.item_id)
