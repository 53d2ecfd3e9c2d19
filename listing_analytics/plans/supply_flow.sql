WITH listed AS (
  SELECT snapshot_timestamp, item_id, auction_id, coalesce(quantity, 0) AS units
  FROM auction_listings
  WHERE snapshot_timestamp >= TIMESTAMP '2026-07-14 00:03:11'
), steps AS (
  SELECT snapshot_timestamp, lag(snapshot_timestamp) OVER (ORDER BY snapshot_timestamp) AS previous_snapshot
  FROM (SELECT DISTINCT snapshot_timestamp FROM listed)
), present AS (
  SELECT s.*, l.item_id, l.auction_id, l.units FROM steps s JOIN listed l USING (snapshot_timestamp)
), past AS (
  SELECT s.*, l.item_id, l.auction_id, l.units FROM steps s JOIN listed l ON l.snapshot_timestamp = s.previous_snapshot
)
SELECT item_id, snapshot_timestamp, coalesce(n.previous_snapshot, p.previous_snapshot) AS previous_snapshot,
       count(*) FILTER (p.units IS NULL) AS new_listings,
       CAST(coalesce(sum(n.units) FILTER (p.units IS NULL), 0) AS BIGINT) AS new_units,
       count(*) FILTER (n.units IS NULL) AS gone_listings,
       CAST(coalesce(sum(p.units) FILTER (n.units IS NULL), 0) AS BIGINT) AS gone_units,
       CAST(coalesce(sum(n.units - p.units), 0) AS BIGINT) AS changed_units
FROM present n FULL JOIN past p USING (snapshot_timestamp, item_id, auction_id)
WHERE coalesce(n.previous_snapshot, p.previous_snapshot) IS NOT NULL
GROUP BY ALL
