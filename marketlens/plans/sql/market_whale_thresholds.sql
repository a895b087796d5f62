-- All-history 90th percentile of trade value per slug.
SELECT slug, count(*) AS trades,
       percentile_cont(0.9) WITHIN GROUP (ORDER BY CAST(size * price AS DOUBLE)) AS threshold
FROM trades WHERE size IS NOT NULL AND price IS NOT NULL AND slug IS NOT NULL
GROUP BY slug
