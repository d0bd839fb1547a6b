WITH state AS (SELECT DISTINCT corpus, title, step, rank, links FROM rank_state)
SELECT corpus, dst AS title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * sum(contribution) AS rank FROM (
  SELECT corpus, unnest(links) AS dst, rank / len(links) AS contribution FROM state WHERE len(links) > 0
) GROUP BY corpus, dst
