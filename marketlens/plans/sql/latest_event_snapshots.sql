-- Newest snapshot of each event with its snapshot count.
SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, count(*) OVER (PARTITION BY id) AS snapshots,
           row_number() OVER (PARTITION BY id ORDER BY created_at DESC) AS rn
    FROM market_events e) WHERE rn = 1
