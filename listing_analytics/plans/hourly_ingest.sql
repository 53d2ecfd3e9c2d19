-- Listing table after ingest: stored rows unchanged, plus the first offer
-- (earliest landed_at, then payload_id, then position) of each new key
-- among basket listings of accepted polls. loaded_at of new rows is the
-- load time, so it is left NULL here.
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
           l.a.quantity AS quantity, l.a.unit_price AS unit_price,
           l.landed_at, l.payload_id, l.pos
    FROM listings l JOIN verdict v USING (fetched_at)
    WHERE v.reason IS NULL AND l.a.item.id IN (SELECT item_id FROM basket_items)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_timestamp, auction_id
                                 ORDER BY landed_at, payload_id, pos) AS rn
    FROM offers
),
fresh AS (
    SELECT r.snapshot_timestamp, r.auction_id, r.item_id, r.quantity, r.unit_price,
           NULL::TIMESTAMPTZ AS loaded_at
    FROM ranked r
    WHERE r.rn = 1
      AND NOT EXISTS (SELECT 1 FROM auction_listings s
                      WHERE s.snapshot_timestamp = r.snapshot_timestamp
                        AND s.auction_id = r.auction_id)
)
SELECT snapshot_timestamp, auction_id, item_id, quantity, unit_price, loaded_at
FROM auction_listings
UNION ALL
SELECT * FROM fresh
