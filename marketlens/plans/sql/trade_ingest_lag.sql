-- Per UTC trade date: ingest lag statistics of trades with a source timestamp.
WITH t AS (
    SELECT CAST(trade_time AS DATE) AS trade_date,
           (epoch_us(created_at) - epoch_us(trade_time)) / 1e6 AS lag
    FROM trades WHERE "timestamp" IS NOT NULL)
SELECT trade_date, count(*) AS trades, quantile_cont(lag, 0.5) AS median_lag_s,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 3600) AS late_trades
FROM t GROUP BY trade_date
