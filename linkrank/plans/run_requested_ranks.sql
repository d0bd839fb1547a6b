WITH RECURSIVE titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM dump_lines
),
lines AS (
  SELECT line_id, corpus, title, page,
         list_sort(list_distinct(list_filter(list_transform(
           list_filter(regexp_extract_all(page, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1),
                       lambda x: NOT contains(x, ':') AND NOT starts_with(x, '#')),
           lambda x: regexp_replace((CASE WHEN split_part(split_part(x, '#', 1), '|', 1)[1:1] = 'ß' THEN 'SS' ELSE upper(split_part(split_part(x, '#', 1), '|', 1)[1:1]) END) || split_part(split_part(x, '#', 1), '|', 1)[2:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: x <> ''))) AS links
  FROM titled
  WHERE title IS NOT NULL AND NOT contains(title, ':')
),
pages AS (
  SELECT corpus, title, min(links) AS links FROM lines GROUP BY corpus, title
),
edges AS (
  SELECT corpus, title AS src, unnest(links) AS dst, CAST(len(links) AS INTEGER) AS out_degree
  FROM pages
),
nodes AS (
  SELECT corpus, title FROM pages UNION SELECT corpus, dst FROM edges
),
requests AS (
  SELECT DISTINCT run_id, corpus, iterations, coalesce(damping, 0.85::DOUBLE) AS damping,
         coalesce(top_k, 10) AS top_k
  FROM rank_runs
),
valid AS (
  SELECT * FROM requests
  WHERE corpus IN (SELECT corpus FROM wiki_corpora) AND iterations >= 1
    AND damping >= 0 AND damping <= 1 AND top_k >= 0
),
configs AS (SELECT DISTINCT corpus, iterations, damping FROM valid),
r(corpus, iterations, damping, title, rank, it) AS (
  SELECT c.corpus, c.iterations, c.damping, p.title, 1.0::DOUBLE, 0
  FROM configs c JOIN pages p ON p.corpus = c.corpus
  UNION ALL
  SELECT n.corpus, m.iterations, m.damping, n.title,
         (1 - m.damping) + m.damping * coalesce(s.total, 0), m.it + 1
  FROM (SELECT DISTINCT corpus, iterations, damping, it FROM r WHERE it < iterations) m
  JOIN nodes n ON n.corpus = m.corpus
  LEFT JOIN (
    SELECT p.corpus, p.iterations, p.damping, e.dst, sum(p.rank / e.out_degree) AS total
    FROM r p JOIN edges e ON e.corpus = p.corpus AND e.src = p.title
    GROUP BY p.corpus, p.iterations, p.damping, e.dst
  ) s ON s.corpus = m.corpus AND s.iterations = m.iterations AND s.damping = m.damping
     AND s.dst = n.title
),
ranked AS (
  SELECT corpus, iterations, damping, title, CAST(floor(rank * 100000 + 0.000001) AS BIGINT) AS rank_key,
         row_number() OVER (PARTITION BY corpus, iterations, damping ORDER BY CAST(floor(rank * 100000 + 0.000001) AS BIGINT) DESC, title ASC) AS position
  FROM r WHERE it = iterations
)
SELECT v.run_id, k.corpus, k.position, k.title, k.rank_key
FROM ranked k JOIN valid v
  ON v.corpus = k.corpus AND v.iterations = k.iterations AND v.damping = k.damping
WHERE k.position <= v.top_k
