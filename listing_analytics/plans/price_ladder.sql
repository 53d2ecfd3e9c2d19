SELECT item_id, snapshot_timestamp, unit_price_gold, listing_count, units,
       CAST(sum(units) OVER upwards AS BIGINT) AS cumulative_units,
       sum(CAST(units * unit_price_gold AS DECIMAL(38, 4))) OVER upwards AS cumulative_cost_gold
FROM (
  SELECT item_id, snapshot_timestamp, unit_price_gold, count(*) AS listing_count,
         CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units
  FROM staged_listings
  GROUP BY ALL
)
WINDOW upwards AS (PARTITION BY item_id, snapshot_timestamp ORDER BY unit_price_gold)
