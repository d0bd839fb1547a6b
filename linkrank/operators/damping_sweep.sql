WITH titled AS (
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
r0 AS (SELECT corpus, title, 1.0::DOUBLE AS rank FROM pages),
d0_1 AS (
  SELECT n.corpus, n.title, (1 - 0.5::DOUBLE) + 0.5::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r0 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
d1_1 AS (
  SELECT n.corpus, n.title, (1 - 0.7::DOUBLE) + 0.7::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r0 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
d2_1 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r0 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
d3_1 AS (
  SELECT n.corpus, n.title, (1 - 0.95::DOUBLE) + 0.95::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r0 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
allr AS (
  SELECT 0.5::DOUBLE AS damping, * FROM d0_1 UNION ALL SELECT 0.7::DOUBLE, * FROM d1_1
  UNION ALL SELECT 0.85::DOUBLE, * FROM d2_1 UNION ALL SELECT 0.95::DOUBLE, * FROM d3_1
)
SELECT corpus, damping, position, title, rank_key FROM (
  SELECT corpus, damping, title, CAST(floor(rank * 100000 + 0.000001) AS BIGINT) AS rank_key,
         row_number() OVER (PARTITION BY corpus, damping ORDER BY CAST(floor(rank * 100000 + 0.000001) AS BIGINT) DESC, title ASC) AS position
  FROM allr
) WHERE position <= 10
