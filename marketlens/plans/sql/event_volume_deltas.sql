-- Volume and liquidity change between consecutive snapshots of each event.
SELECT id, created_at, prev_created_at, volume,
       volume - prev_volume AS volume_change, liquidity - prev_liquidity AS liquidity_change
FROM (SELECT id, created_at, volume, liquidity,
             lag(created_at) OVER w AS prev_created_at, lag(volume) OVER w AS prev_volume,
             lag(liquidity) OVER w AS prev_liquidity
      FROM market_events WINDOW w AS (PARTITION BY id ORDER BY created_at))
WHERE prev_created_at IS NOT NULL
