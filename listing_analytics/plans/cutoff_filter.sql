-- Stored rows at or after the analysis cutoff.
SELECT id, snapshot_timestamp, auction_id, item_id, quantity, unit_price, loaded_at FROM auction_listings
WHERE snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
