WITH prices AS (
  SELECT item_id, snapshot_timestamp, min(unit_price_gold) AS price FROM staged_listings GROUP BY ALL
), votes AS (
  SELECT p.name, p.low_id, p.high_id,
         count(*) FILTER (l.price > h.price) AS votes_low,
         count(*) FILTER (h.price > l.price) AS votes_high
  FROM tier_pairs p
  LEFT JOIN prices l ON l.item_id = p.low_id
  LEFT JOIN prices h ON h.item_id = p.high_id AND h.snapshot_timestamp = l.snapshot_timestamp
  GROUP BY ALL
)
SELECT *, CASE WHEN votes_low > votes_high THEN low_id WHEN votes_high > votes_low THEN high_id END AS gold_id
FROM votes
