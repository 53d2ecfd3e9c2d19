-- Stored quantities beyond the 32-bit range.
SELECT id, snapshot_timestamp, auction_id, item_id, quantity,
       unit_price IS NOT NULL AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00' AS in_scope
FROM auction_listings
WHERE quantity > 2147483647 OR quantity < -2147483648
