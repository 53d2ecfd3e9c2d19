-- Whether basket and tier-pair ids exist in the catalogue and are traded.
WITH ids AS (
    SELECT item_id FROM basket_items UNION SELECT low_id FROM tier_pairs UNION SELECT high_id FROM tier_pairs
),
landed AS (SELECT DISTINCT unnest(auctions).item.id AS item_id FROM poll_payloads),
stored AS (SELECT item_id, count(DISTINCT snapshot_timestamp) AS n FROM auction_listings GROUP BY item_id)
SELECT i.item_id,
       i.item_id IN (SELECT item_id FROM item_catalogue) AS found,
       s.n IS NOT NULL OR i.item_id IN (SELECT item_id FROM landed WHERE item_id IS NOT NULL) AS traded,
       coalesce(s.n, 0)::BIGINT AS n_snapshots
FROM ids i LEFT JOIN stored s USING (item_id)
WHERE i.item_id IS NOT NULL
