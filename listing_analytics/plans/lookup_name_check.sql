-- Hand-kept names against the catalogue's en_US names and the basket.
WITH ids AS (SELECT item_id FROM item_lookup UNION SELECT item_id FROM basket_items),
cat AS (SELECT c.item_id, c.name['en_US'] AS catalogue_name FROM item_catalogue c SEMI JOIN ids USING (item_id)),
counts AS (SELECT item_id, count(*) AS n FROM item_lookup GROUP BY item_id),
rows_ AS (
    SELECT l.item_id, l.item_name, c.n FROM item_lookup l JOIN counts c USING (item_id)
    UNION ALL
    SELECT DISTINCT b.item_id, NULL, 0 FROM basket_items b
    WHERE b.item_id NOT IN (SELECT item_id FROM item_lookup)
)
SELECT r.item_id, r.item_name, c.catalogue_name,
       CASE WHEN r.n = 0 THEN 'no_lookup_row'
            WHEN c.catalogue_name IS NULL THEN 'not_in_catalogue'
            WHEN r.item_name = c.catalogue_name THEN 'same'
            WHEN lower(trim(r.item_name)) = lower(trim(c.catalogue_name)) THEN 'case_or_space'
            ELSE 'different' END AS status,
       r.n > 1 AS repeated_id
FROM rows_ r LEFT JOIN cat c USING (item_id)
