WITH state AS (SELECT DISTINCT corpus, title, step, rank, links FROM rank_state),
targets AS (SELECT DISTINCT corpus, unnest(links) AS title FROM state)
SELECT r.corpus, r.rows, n.nodes, r.rows - n.nodes AS repeated, n.dangling, n.edges,
       coalesce(u.unknown_targets, 0) AS unknown_targets, r.step, n.rank_sum, n.min_rank, n.max_rank
FROM (SELECT corpus, count(*) AS rows, CAST(max(step) AS INTEGER) AS step FROM rank_state GROUP BY corpus) r
JOIN (SELECT corpus, count(*) AS nodes, count(*) FILTER (WHERE len(links) = 0) AS dangling,
             CAST(sum(len(links)) AS BIGINT) AS edges, sum(rank) AS rank_sum, min(rank) AS min_rank,
             max(rank) AS max_rank FROM state GROUP BY corpus) n ON n.corpus = r.corpus
LEFT JOIN (SELECT t.corpus, count(*) AS unknown_targets FROM targets t
           WHERE NOT EXISTS (SELECT 1 FROM state s WHERE s.corpus = t.corpus AND s.title = t.title)
           GROUP BY t.corpus) u ON u.corpus = r.corpus
