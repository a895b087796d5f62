WITH resolved AS (
    SELECT DISTINCT condition_id FROM resolution_notices
    WHERE status = 'settled' AND len(list_filter(payouts, lambda p: p > 0)) > 0
      AND len(list_filter(payouts, lambda p: coalesce(p < 0, true))) = 0
), holders AS (
    SELECT condition_id, outcome_index, proxy_wallet, sum(CASE side WHEN 'BUY' THEN size ELSE -size END) AS shares
    FROM trades
    WHERE proxy_wallet IS NOT NULL AND condition_id IS NOT NULL AND outcome_index IS NOT NULL AND size IS NOT NULL
      AND side IN ('BUY', 'SELL') AND condition_id NOT IN (SELECT condition_id FROM resolved)
    GROUP BY ALL HAVING shares > 0
)
SELECT condition_id, outcome_index, proxy_wallet, shares::DECIMAL(28, 6) AS shares,
    100 * shares::DOUBLE / (sum(shares) OVER outcome)::DOUBLE AS held_percent,
    rank() OVER (PARTITION BY condition_id, outcome_index ORDER BY shares DESC) AS holder_rank
FROM holders WINDOW outcome AS (PARTITION BY condition_id, outcome_index)
