-- Catalogue details of basket and tier-pair ids; unknown ids are not found.
WITH ids AS (
    SELECT item_id FROM basket_items UNION SELECT low_id FROM tier_pairs UNION SELECT high_id FROM tier_pairs
)
SELECT i.item_id, c.item_id IS NOT NULL AS found, c.name['en_US'] AS name, c.quality, c.level
FROM ids i LEFT JOIN item_catalogue c USING (item_id)
WHERE i.item_id IS NOT NULL
