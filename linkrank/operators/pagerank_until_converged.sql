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
r(corpus, title, rank, it, done) AS (
  SELECT corpus, title, 1.0::DOUBLE, 0, false FROM pages
  UNION ALL
  SELECT corpus, title, rank, it, max_change <= 0.0001 OR it = 100 FROM (
    SELECT x.*, max(abs(x.rank - coalesce(q.rank, 0))) OVER (PARTITION BY x.corpus) AS max_change
    FROM (
      SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank, m.it + 1 AS it
      FROM (SELECT DISTINCT corpus, it FROM r WHERE NOT done) m
      JOIN nodes n ON n.corpus = m.corpus
      LEFT JOIN (
        SELECT p.corpus, e.dst, sum(p.rank / e.out_degree) AS total
        FROM r p JOIN edges e ON e.corpus = p.corpus AND e.src = p.title
        WHERE NOT p.done
        GROUP BY p.corpus, e.dst
      ) s ON s.corpus = n.corpus AND s.dst = n.title
    ) x
    LEFT JOIN (SELECT corpus, title, rank FROM r WHERE NOT done) q
      ON q.corpus = x.corpus AND q.title = x.title
  )
)
SELECT corpus, title, rank, CAST(floor(rank * 100000 + 0.000001) AS BIGINT) AS rank_key, CAST(it AS INTEGER) AS iterations FROM r WHERE done
