-- One row per market outcome with the token at the same list position.
WITH m AS (
    SELECT market_id, created_at, market_slug,
           CASE WHEN json_valid(outcomes) AND json_type(outcomes) = 'ARRAY'
                THEN json_extract_string(outcomes, '$[*]') END AS o,
           CASE WHEN json_valid(clob_token_ids) AND json_type(clob_token_ids) = 'ARRAY'
                THEN json_extract_string(clob_token_ids, '$[*]') END AS t
    FROM markets),
x AS (SELECT *, generate_subscripts(o, 1) AS i FROM m WHERE o IS NOT NULL)
SELECT market_id, created_at, market_slug, CAST(i - 1 AS INTEGER) AS outcome_index,
       o[i] AS outcome, CASE WHEN i <= len(t) THEN t[i] END AS token_id
FROM x
