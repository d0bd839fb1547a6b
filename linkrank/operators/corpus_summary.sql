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
missing AS (SELECT DISTINCT e.corpus, e.dst FROM edges e
            WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.corpus = e.corpus AND p.title = e.dst))
SELECT c.corpus,
  (SELECT count(*) FROM dump_lines d WHERE d.corpus = c.corpus) AS lines,
  (SELECT count(*) FROM lines l WHERE l.corpus = c.corpus) AS article_lines,
  (SELECT count(*) FROM pages p WHERE p.corpus = c.corpus) AS pages,
  (SELECT count(*) FROM pages p WHERE p.corpus = c.corpus AND len(p.links) = 0) AS dangling,
  (SELECT count(*) FROM edges e WHERE e.corpus = c.corpus) AS edges,
  (SELECT count(*) FROM pages p WHERE p.corpus = c.corpus AND list_contains(p.links, p.title)) AS self_links,
  (SELECT count(*) FROM nodes n WHERE n.corpus = c.corpus) AS nodes,
  (SELECT count(*) FROM missing m WHERE m.corpus = c.corpus) AS missing
FROM (SELECT DISTINCT corpus FROM dump_lines) c
