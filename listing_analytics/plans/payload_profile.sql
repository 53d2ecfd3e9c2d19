-- Header, listing count and first listing of each distinct document.
WITH docs AS (
    -- Copies of a document are identical rows; keep one.
    SELECT DISTINCT ON (payload_id) * FROM poll_payloads ORDER BY payload_id
)
SELECT payload_id, last_modified,
       coalesce(len(auctions), 0)::BIGINT AS n_listings,
       auctions[1].id AS first_auction_id,
       auctions[1].item.id AS first_item_id,
       auctions[1].quantity AS first_quantity,
       auctions[1].unit_price AS first_unit_price
FROM docs
