-- Offers of accepted polls against the rows stored at the same snapshot times.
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
ids AS (
    SELECT snapshot_timestamp, auction_id, true AS offered, false AS stored FROM offers
    UNION ALL
    SELECT snapshot_timestamp, auction_id, false, true FROM auction_listings
    WHERE snapshot_timestamp IN (SELECT snapshot_timestamp FROM offers)
),
sides AS (
    SELECT snapshot_timestamp, auction_id, bool_or(offered) AS offered, bool_or(stored) AS stored
    FROM ids GROUP BY ALL
),
same AS (
    SELECT DISTINCT s.snapshot_timestamp, s.auction_id
    FROM auction_listings s JOIN offers o
      ON o.snapshot_timestamp = s.snapshot_timestamp AND o.auction_id = s.auction_id
     AND o.item_id IS NOT DISTINCT FROM s.item_id AND o.quantity IS NOT DISTINCT FROM s.quantity
     AND o.unit_price IS NOT DISTINCT FROM s.unit_price
)
SELECT snapshot_timestamp,
       count(*) FILTER (offered) AS offered,
       count(*) FILTER (stored) AS stored,
       count(*) FILTER (offered AND NOT stored) AS missing,
       count(*) FILTER (stored AND NOT offered) AS extra,
       count(*) FILTER (offered AND stored AND (snapshot_timestamp, auction_id) NOT IN (FROM same)) AS changed
FROM sides
GROUP BY snapshot_timestamp
