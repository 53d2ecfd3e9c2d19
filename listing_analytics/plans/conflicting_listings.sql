-- Listing keys offered twice or more, or offered and already stored, with
-- the number of differing versions.
WITH docs AS (
    -- Copies of a document are identical rows; keep one.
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
offers AS (
    SELECT v.snapshot_timestamp, l.a.id AS auction_id, l.a.item.id AS item_id,
           l.a.quantity AS quantity, l.a.unit_price AS unit_price
    FROM listings l JOIN verdict v USING (fetched_at)
    WHERE v.reason IS NULL AND l.a.item.id IN (SELECT item_id FROM basket_items)
),
per_key AS (
    SELECT snapshot_timestamp, auction_id, count(*) AS n_offers
    FROM offers GROUP BY snapshot_timestamp, auction_id
),
stored AS (
    SELECT s.snapshot_timestamp, s.auction_id, s.item_id, s.quantity, s.unit_price
    FROM auction_listings s SEMI JOIN per_key k USING (snapshot_timestamp, auction_id)
),
versions AS (
    SELECT snapshot_timestamp, auction_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * FROM (SELECT * FROM offers UNION ALL SELECT * FROM stored))
    GROUP BY snapshot_timestamp, auction_id
),
in_table AS (SELECT DISTINCT snapshot_timestamp, auction_id FROM stored)
SELECT k.snapshot_timestamp, k.auction_id, k.n_offers::BIGINT AS n_offers,
       v.n_versions::BIGINT AS n_versions, t.auction_id IS NOT NULL AS in_table
FROM per_key k
JOIN versions v USING (snapshot_timestamp, auction_id)
LEFT JOIN in_table t USING (snapshot_timestamp, auction_id)
WHERE k.n_offers >= 2 OR t.auction_id IS NOT NULL
