-- Item snapshot mart with quality tiers: the basket is widened by both ids of
-- every pair whose upper tier clean market prices decide, the history by their
-- first offers in the landed polls. Polls are judged by the basket as it was.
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
    WHERE v.reason IS NULL AND l.a.id IS NOT NULL
),
first_offers AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (PARTITION BY snapshot_timestamp, auction_id
                               ORDER BY landed_at, payload_id, pos) = 1
),
market AS (
    SELECT * FROM first_offers
    WHERE unit_price IS NOT NULL AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
),
market_quartiles AS (
    SELECT item_id, snapshot_timestamp,
           quantile_cont(unit_price, 0.25)::DECIMAL(24, 2) AS q1,
           quantile_cont(unit_price, 0.75)::DECIMAL(24, 2) AS q3
    FROM market GROUP BY ALL
),
market_prices AS (
    SELECT item_id, snapshot_timestamp, min(unit_price) AS price
    FROM market JOIN market_quartiles USING (item_id, snapshot_timestamp)
    WHERE unit_price <= q3 + 1.5 * (q3 - q1)
      AND unit_price >= greatest(q1 - 1.5 * (q3 - q1), 0.1 * q1)
    GROUP BY ALL
),
votes AS (
    SELECT p.name, p.low_id, p.high_id,
           count(*) FILTER (WHERE l.price > h.price) AS low_votes,
           count(*) FILTER (WHERE h.price > l.price) AS high_votes
    FROM tier_pairs p
    JOIN market_prices l ON l.item_id = p.low_id
    JOIN market_prices h ON h.item_id = p.high_id AND h.snapshot_timestamp = l.snapshot_timestamp
    GROUP BY ALL
),
tiers AS (
    SELECT item_id, min(tier) AS tier
    FROM (
        SELECT low_id AS item_id, CASE WHEN low_votes > high_votes THEN 'gold' ELSE 'silver' END AS tier
        FROM votes WHERE low_votes <> high_votes
        UNION ALL
        SELECT high_id, CASE WHEN high_votes > low_votes THEN 'gold' ELSE 'silver' END
        FROM votes WHERE low_votes <> high_votes
    )
    GROUP BY item_id
),
first_tracked AS (
    SELECT * FROM offers
    WHERE item_id IN (SELECT item_id FROM basket_items UNION SELECT item_id FROM tiers)
    QUALIFY row_number() OVER (PARTITION BY snapshot_timestamp, auction_id
                               ORDER BY landed_at, payload_id, pos) = 1
),
history AS (
    SELECT snapshot_timestamp, auction_id, item_id, quantity, unit_price
    FROM auction_listings
    UNION ALL
    SELECT snapshot_timestamp, auction_id, item_id, quantity, unit_price
    FROM first_tracked
    WHERE NOT EXISTS (SELECT 1 FROM auction_listings s
                      WHERE s.snapshot_timestamp = first_tracked.snapshot_timestamp
                        AND s.auction_id = first_tracked.auction_id)
),
cleaned AS (
    SELECT * FROM history
    WHERE item_id IS NOT NULL AND unit_price IS NOT NULL
      AND snapshot_timestamp >= TIMESTAMPTZ '2026-07-14 00:03:11+00'
),
quartiles AS (
    SELECT item_id, snapshot_timestamp,
           quantile_cont(unit_price, 0.25)::DECIMAL(24, 2) AS q1,
           quantile_cont(unit_price, 0.75)::DECIMAL(24, 2) AS q3
    FROM cleaned GROUP BY ALL
),
aggregated AS (
    SELECT item_id, snapshot_timestamp,
           (min(unit_price)::DECIMAL(38, 4) / 10000)::DECIMAL(19, 4) AS min_price_gold,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT auction_id)::BIGINT AS listing_count,
           stddev_samp(unit_price / 10000.0) AS sd
    FROM cleaned JOIN quartiles USING (item_id, snapshot_timestamp)
    WHERE unit_price <= q3 + 1.5 * (q3 - q1)
      AND unit_price >= greatest(q1 - 1.5 * (q3 - q1), 0.1 * q1)
    GROUP BY item_id, snapshot_timestamp
)
SELECT a.item_id, c.name['en_US'] AS item_name, t.tier, a.snapshot_timestamp, a.min_price_gold,
       a.total_quantity, a.listing_count, round(a.sd, 4) AS price_stddev,
       round(a.sd / nullif(a.min_price_gold::DOUBLE, 0), 4) AS price_cv
FROM aggregated a
LEFT JOIN item_catalogue c USING (item_id)
LEFT JOIN tiers t USING (item_id)
