-- Trades with their markets' id, question and volume through the slug.
SELECT t.*, m.market_id, m.question AS market_name, m.volume_num
FROM trades t JOIN markets m ON t.slug = m.market_slug
