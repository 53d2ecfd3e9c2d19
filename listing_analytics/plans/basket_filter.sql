-- Listings of every landed document whose item is tracked.
SELECT * FROM (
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
elems AS (
    SELECT payload_id, fetched_at, snap,
           unnest(auctions) AS a, generate_subscripts(auctions, 1) - 1 AS pos
    FROM parsed
)
SELECT payload_id, pos::INTEGER AS pos, fetched_at, snap AS snapshot_timestamp,
       a.id AS auction_id, a.item.id AS item_id, a.quantity AS quantity,
       a.unit_price AS unit_price, a.time_left AS time_left
FROM elems
) WHERE item_id IN (SELECT item_id FROM basket_items)
