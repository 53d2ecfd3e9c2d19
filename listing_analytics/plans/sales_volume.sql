-- Units sold since the previous snapshot, over the result of staged_listings.
WITH listed AS (
    SELECT a.snapshot_timestamp, a.item_id, a.auction_id, a.quantity, a.unit_price,
           CASE t.time_left WHEN 'MEDIUM' THEN INTERVAL 30 MINUTE WHEN 'LONG' THEN INTERVAL 2 HOUR
                            WHEN 'VERY_LONG' THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END AS guaranteed,
           (a.snapshot_timestamp, a.auction_id) IN (SELECT (snapshot_timestamp, auction_id) FROM staged_listings) AS kept
    FROM auction_listings a LEFT JOIN listing_time_left t USING (id)
    WHERE a.snapshot_timestamp >= TIMESTAMP '2026-07-14 00:03:11'
),
steps AS (
    SELECT snapshot_timestamp AS now_at, lag(snapshot_timestamp) OVER (ORDER BY snapshot_timestamp) AS before_at
    FROM (SELECT DISTINCT snapshot_timestamp FROM listed)
),
pairs AS (
    SELECT s.now_at, s.before_at, p.item_id, p.kept, p.unit_price,
           n.auction_id IS NULL AS gone,
           p.snapshot_timestamp + p.guaranteed > s.now_at AS certain,
           coalesce(p.quantity, 0) AS units,
           greatest(coalesce(p.quantity - n.quantity, 0), 0) AS fell
    FROM steps s JOIN listed p ON p.snapshot_timestamp = s.before_at
    LEFT JOIN listed n ON n.snapshot_timestamp = s.now_at AND n.item_id = p.item_id AND n.auction_id = p.auction_id
),
parts AS (
    SELECT *, CASE WHEN gone THEN 0 ELSE fell END AS partly,
           CASE WHEN gone AND certain THEN units ELSE 0 END AS sold_out,
           CASE WHEN gone AND NOT certain THEN units ELSE 0 END AS unclear
    FROM pairs
)
SELECT item_id, now_at AS snapshot_timestamp, before_at AS previous_snapshot,
       sum(partly)::BIGINT AS partly_sold_units,
       sum(sold_out)::BIGINT AS sold_out_units,
       sum(unclear)::BIGINT AS unclear_units,
       (sum(CASE WHEN kept THEN (partly + sold_out)::HUGEINT * unit_price ELSE 0 END)::DECIMAL(38, 4) / 10000)::DECIMAL(38, 4) AS sold_value_gold
FROM parts
GROUP BY ALL
