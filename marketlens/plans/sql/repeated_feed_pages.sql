-- Pages that repeat an earlier page of the same feed byte for byte.
SELECT page_seq, entity, first_page_seq, copies FROM (
    SELECT page_seq, entity, min(page_seq) OVER w AS first_page_seq, count(*) OVER w AS copies
    FROM feed_pages WINDOW w AS (PARTITION BY entity, body))
WHERE copies >= 2 AND page_seq <> first_page_seq
