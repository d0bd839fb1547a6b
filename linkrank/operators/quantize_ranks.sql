WITH state AS (SELECT DISTINCT corpus, title, step, rank, links FROM rank_state)
SELECT corpus, title, rank_key, printf('%7d.%04d', (rank_key + 5) // 100000, (rank_key + 5) // 10 % 10000) AS rank_text FROM (SELECT corpus, title, CAST(floor(rank * 100000 + 0.000001) AS BIGINT) AS rank_key FROM state)
