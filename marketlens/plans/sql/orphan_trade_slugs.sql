-- Trade slugs (NULL as one group) that match no market slug.
SELECT slug, count(*) AS trades, min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time
FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE m.market_slug = t.slug)
GROUP BY slug
