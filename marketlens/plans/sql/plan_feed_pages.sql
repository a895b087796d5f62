-- Pages of 100 over the markets feed, up to and including the first short page.
WITH n AS (SELECT count(*) AS n FROM markets)
SELECT k AS page_no, k * 100 AS start_offset, least(100, n - k * 100) AS records,
       k = n // 100 AS last
FROM n, range(0, n // 100 + 1) r(k)
