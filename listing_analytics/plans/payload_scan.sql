-- Each distinct landed document with its snapshot time and header status.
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
)
SELECT payload_id, fetched_at, landed_at, last_modified,
       snap AS snapshot_timestamp,
       CASE WHEN last_modified IS NULL THEN 'absent'
            WHEN last_modified = '' THEN 'empty'
            WHEN snap IS NOT NULL THEN 'ok'
            ELSE 'malformed' END AS header_status,
       coalesce(len(auctions), 0)::BIGINT AS n_listings
FROM parsed
