-- Pairs of supply and later price changes, over the result of hour_over_hour.
WITH lags AS (SELECT unnest(range(7))::INTEGER AS lag),
changes AS (SELECT *, date_trunc('hour', snapshot_timestamp) AS hour FROM hour_over_hour),
pairs AS (
    SELECT x.item_id, l.lag, x.quantity_change_pct AS x, y.price_change_pct AS y
    FROM changes x CROSS JOIN lags l
    JOIN changes y ON y.item_id = x.item_id AND y.hour = x.hour + l.lag * INTERVAL 1 HOUR
    WHERE x.quantity_change_pct IS NOT NULL AND y.price_change_pct IS NOT NULL
)
SELECT i.item_id, l.lag, count(p.x) AS n_pairs,
       CASE WHEN count(DISTINCT p.x) > 1 AND count(DISTINCT p.y) > 1 THEN corr(p.x, p.y) END AS change_corr
FROM (SELECT DISTINCT item_id FROM hour_over_hour) i CROSS JOIN lags l
LEFT JOIN pairs p ON p.item_id = i.item_id AND p.lag = l.lag
GROUP BY ALL
