WITH state AS (SELECT DISTINCT corpus, title, step, rank, links FROM rank_state)
SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY CAST(floor(rank * 100000 + 0.000001) AS BIGINT) DESC, title ASC) AS position,
       title, CAST(floor(rank * 100000 + 0.000001) AS BIGINT) AS rank_key FROM state
