-- Snapshot times returned by two or more polls; malformed headers ignored.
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
per_poll AS (
    SELECT fetched_at, min(snap) AS snap
    FROM parsed
    GROUP BY fetched_at
    HAVING bool_and(snap IS NOT NULL)
)
SELECT snap AS snapshot_timestamp, count(*)::BIGINT AS polls,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM per_poll
GROUP BY snap
HAVING count(*) >= 2
