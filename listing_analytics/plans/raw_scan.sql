-- The stored listing table with its declared columns.
SELECT id, snapshot_timestamp, auction_id, item_id, quantity, unit_price, loaded_at FROM auction_listings
