-- Wanted names that resolve to an exact catalogue name, with the id.
WITH named AS (
    SELECT item_id, name['en_US'] AS item_name,
           list_distinct(list_filter(string_split_regex(lower(name['en_US']), '\s+'), lambda w: w <> '')) AS words
    FROM item_catalogue
    WHERE name['en_US'] IS NOT NULL
),
wanted AS (
    SELECT DISTINCT name,
           list_distinct(list_filter(string_split_regex(lower(name), '\s+'), lambda w: w <> '')) AS words
    FROM wanted_names
    WHERE name IS NOT NULL
),
hits AS (
    SELECT w.name, n.item_id, n.item_name,
           row_number() OVER (PARTITION BY w.name ORDER BY n.item_id DESC) AS rank,
           lower(n.item_name) = lower(w.name) AS exact
    FROM wanted w JOIN named n ON len(w.words) > 0 AND list_has_all(n.words, w.words)
),
kept AS (SELECT * FROM hits WHERE rank <= 50),
per_name AS (
    SELECT name, max(item_id) FILTER (WHERE exact) AS exact_id,
           list({'item_id': item_id, 'name': item_name} ORDER BY item_id DESC) FILTER (WHERE rank <= 5) AS top
    FROM kept GROUP BY name
)
SELECT name, exact_id AS item_id FROM per_name WHERE exact_id IS NOT NULL
