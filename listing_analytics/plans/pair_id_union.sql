-- Distinct ids on either side of a tier pair.
SELECT low_id AS item_id FROM tier_pairs UNION SELECT high_id FROM tier_pairs
