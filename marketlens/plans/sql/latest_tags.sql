-- Newest version of each tag with its version count.
SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, count(*) OVER (PARTITION BY id) AS versions,
           row_number() OVER (PARTITION BY id ORDER BY created_at DESC) AS rn
    FROM tags t) WHERE rn = 1
