-- Markets with a volume, ranked by it; ties share a rank.
SELECT market_id, created_at, market_slug, volume_num,
       rank() OVER (ORDER BY volume_num DESC) AS volume_rank
FROM markets WHERE volume_num IS NOT NULL
