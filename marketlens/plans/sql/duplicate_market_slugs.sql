-- Market slugs held by two or more markets rows.
SELECT market_slug, count(*) AS rows, count(DISTINCT market_id) AS distinct_ids,
       list_sort(list_distinct(list(market_id))) AS market_ids
FROM markets WHERE market_slug IS NOT NULL
GROUP BY market_slug HAVING count(*) >= 2
