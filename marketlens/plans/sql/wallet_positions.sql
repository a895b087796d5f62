-- Traded value per wallet, slug, side and outcome inside the report range.
SELECT proxy_wallet, slug, side, outcome, count(*) AS trades,
       CAST(sum(size * price) AS DECIMAL(38, 12)) AS volume
FROM trades
WHERE trade_time BETWEEN TIMESTAMPTZ '2025-11-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-01 00:00:00+00'
  AND size IS NOT NULL AND price IS NOT NULL
GROUP BY proxy_wallet, slug, side, outcome
