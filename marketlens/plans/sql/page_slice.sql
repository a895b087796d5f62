-- Markets rows 200..299 in creation order (ties by id), with their position.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY created_at, market_id) - 1 AS rank, m.*
    FROM markets m) WHERE rank >= 200 AND rank < 300
