-- Event slug to market slug pairs seen in trades, with the event's id and latest title.
WITH pairs AS (
    SELECT event_slug, slug, count(*) AS trades FROM trades
    WHERE event_slug IS NOT NULL AND slug IS NOT NULL GROUP BY event_slug, slug),
ev AS (
    SELECT slug, max(id) AS event_id FROM market_events WHERE slug IS NOT NULL GROUP BY slug),
titled AS (
    SELECT ev.slug, ev.event_id, arg_max_null(e.title, e.created_at) AS event_title
    FROM ev JOIN market_events e ON e.slug = ev.slug AND e.id = ev.event_id
    GROUP BY ev.slug, ev.event_id)
SELECT p.event_slug, p.slug, p.trades, t.event_id, t.event_title
FROM pairs p LEFT JOIN titled t ON t.slug = p.event_slug
