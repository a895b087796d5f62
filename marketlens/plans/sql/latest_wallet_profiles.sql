-- Each wallet's name and pseudonym from its newest trade.
SELECT proxy_wallet, name, pseudonym, trade_time AS last_trade_time, trades FROM (
    SELECT proxy_wallet, name, pseudonym, trade_time,
           count(*) OVER (PARTITION BY proxy_wallet) AS trades,
           row_number() OVER (PARTITION BY proxy_wallet
                              ORDER BY trade_time DESC NULLS FIRST, transaction_hash DESC NULLS FIRST,
                                       condition_id DESC NULLS FIRST) AS rn
    FROM trades WHERE proxy_wallet IS NOT NULL) WHERE rn = 1
