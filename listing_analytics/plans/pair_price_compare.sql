-- Minimum raw price of both tiers of every pair at every priced snapshot.
WITH docs AS (
    SELECT DISTINCT ON (payload_id) * FROM poll_payloads ORDER BY payload_id
),
parsed AS (
    SELECT *,
           CASE WHEN last_modified IS NULL OR last_modified = '' THEN fetched_at
                ELSE timezone('UTC', try_strptime(last_modified, '%a, %d %b %Y %H:%M:%S GMT'))
           END AS snap
    FROM docs
),
listings AS (
    SELECT fetched_at, payload_id, landed_at,
           unnest(auctions) AS a, generate_subscripts(auctions, 1) - 1 AS pos
    FROM docs
),
flags AS (
    SELECT fetched_at,
           bool_or(a.item.id IS NULL) AS no_item,
           bool_or(a.item.id IN (SELECT item_id FROM basket_items) AND a.id IS NULL) AS no_id
    FROM listings
    GROUP BY fetched_at
),
polls AS (
    SELECT fetched_at, min(snap) AS snapshot_timestamp, bool_or(snap IS NULL) AS bad_header,
           count(*) AS n_documents, sum(coalesce(len(auctions), 0)) AS n_listings
    FROM parsed
    GROUP BY fetched_at
),
verdict AS (
    SELECT p.*,
           CASE WHEN p.bad_header THEN 'malformed_header'
                WHEN coalesce(f.no_item, false) THEN 'missing_item_id'
                WHEN coalesce(f.no_id, false) THEN 'missing_listing_id'
           END AS reason
    FROM polls p LEFT JOIN flags f USING (fetched_at)
),
pair_ids AS (
    SELECT low_id AS item_id FROM tier_pairs UNION SELECT high_id FROM tier_pairs
),
raw_prices AS (
    SELECT v.snapshot_timestamp, l.a.item.id AS item_id,
           (min(l.a.unit_price)::DECIMAL(38, 4) / 10000)::DECIMAL(19, 4) AS min_price_gold,
           count(DISTINCT l.a.id)::BIGINT AS n_listings
    FROM listings l JOIN verdict v USING (fetched_at)
    WHERE v.reason IS NULL AND l.a.item.id IN (SELECT item_id FROM pair_ids)
    GROUP BY v.snapshot_timestamp, l.a.item.id
),
snaps AS (
    SELECT DISTINCT snapshot_timestamp FROM verdict WHERE reason IS NULL AND n_listings > 0
),
compared AS (
    SELECT s.snapshot_timestamp, p.name, p.low_id, lo.min_price_gold AS low_min_gold,
           p.high_id, hi.min_price_gold AS high_min_gold
    FROM snaps s CROSS JOIN tier_pairs p
    LEFT JOIN raw_prices lo ON lo.snapshot_timestamp = s.snapshot_timestamp AND lo.item_id = p.low_id
    LEFT JOIN raw_prices hi ON hi.snapshot_timestamp = s.snapshot_timestamp AND hi.item_id = p.high_id
),
tiers AS (
    SELECT *,
           CASE WHEN high_min_gold > low_min_gold THEN high_id
                WHEN low_min_gold > high_min_gold THEN low_id END AS gold_id,
           CASE WHEN high_min_gold > low_min_gold THEN low_id
                WHEN low_min_gold > high_min_gold THEN high_id END AS silver_id
    FROM compared
)
SELECT snapshot_timestamp, name, low_id, low_min_gold, high_id, high_min_gold FROM compared
