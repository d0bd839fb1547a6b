WITH state AS (SELECT DISTINCT corpus, title, step, rank, links FROM rank_state)
SELECT corpus, title AS src, unnest(links) AS dst, rank / len(links) AS contribution FROM state WHERE len(links) > 0
