-- Stored rows with an item and a price.
SELECT id, snapshot_timestamp, auction_id, item_id, quantity, unit_price, loaded_at FROM auction_listings
WHERE item_id IS NOT NULL AND unit_price IS NOT NULL
