-- Snapshot time each poll's header names, with the poll's verdict.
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
)
SELECT fetched_at, snapshot_timestamp AS header_snapshot, reason IS NULL AS accepted, reason
FROM verdict
