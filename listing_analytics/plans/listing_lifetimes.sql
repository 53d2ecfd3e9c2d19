-- Per stored listing: first and last snapshot, rows, and quantities at each end.
SELECT auction_id, arg_min_null(item_id, snapshot_timestamp) AS item_id,
       min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
       count(*)::BIGINT AS n_snapshots,
       arg_min_null(quantity, snapshot_timestamp) AS first_quantity,
       arg_max_null(quantity, snapshot_timestamp) AS last_quantity,
       arg_min_null(unit_price, snapshot_timestamp) AS unit_price
FROM auction_listings GROUP BY auction_id
