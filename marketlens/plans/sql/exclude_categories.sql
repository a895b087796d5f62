-- Trades whose latest event category is neither crypto nor sports.
WITH cats AS (
    SELECT slug, category FROM (
        SELECT slug, category,
               row_number() OVER (PARTITION BY slug ORDER BY created_at DESC, id DESC) AS rn
        FROM market_events WHERE slug IS NOT NULL) WHERE rn = 1)
SELECT t.* FROM trades t LEFT JOIN cats c ON c.slug = t.event_slug
WHERE c.category IS NULL OR lower(trim(c.category)) NOT IN ('crypto', 'sports')
