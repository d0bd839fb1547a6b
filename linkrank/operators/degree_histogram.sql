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
indeg AS (
  SELECT n.corpus, n.title AS node, count(e.src) AS in_degree
  FROM nodes n LEFT JOIN edges e ON e.corpus = n.corpus AND e.dst = n.title
  GROUP BY n.corpus, n.title
)
SELECT corpus, 'in' AS direction, in_degree AS degree, count(*) AS nodes FROM indeg GROUP BY corpus, in_degree
UNION ALL
SELECT corpus, 'out' AS direction, CAST(len(links) AS BIGINT) AS degree, count(*) AS nodes FROM pages GROUP BY corpus, len(links)
