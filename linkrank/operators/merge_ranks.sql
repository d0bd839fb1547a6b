WITH state AS (SELECT DISTINCT corpus, title, step, rank, links FROM rank_state),
snodes AS (
  SELECT corpus, title FROM state UNION SELECT corpus, unnest(links) FROM state
),
steps AS (SELECT corpus, max(step) AS step FROM state GROUP BY corpus),
s0 AS (SELECT corpus, title, rank FROM state),
s1 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(t.total, 0) AS rank
  FROM snodes n LEFT JOIN (
    SELECT st.corpus, d.dst, sum(p.rank / len(st.links)) AS total
    FROM state st, unnest(st.links) AS d(dst)
    JOIN s0 p ON p.corpus = st.corpus AND p.title = st.title
    GROUP BY st.corpus, d.dst
  ) t ON t.corpus = n.corpus AND t.dst = n.title
)
SELECT s.corpus, s.title, CAST(st.step + 1 AS INTEGER) AS step, s.rank,
       coalesce(x.links, []::VARCHAR[]) AS links
FROM s1 s JOIN steps st ON st.corpus = s.corpus
LEFT JOIN state x ON x.corpus = s.corpus AND x.title = s.title
