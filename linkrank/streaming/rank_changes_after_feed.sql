WITH events AS (SELECT DISTINCT * FROM page_events),
valid AS (
  SELECT corpus, replace(title, '&', '&amp;') AS title, lower(trim(action)) AS action,
         event_time, rev_id, page
  FROM events WHERE (CASE WHEN title IS NULL THEN 'no_title'
            WHEN lower(trim(action)) NOT IN ('create', 'edit', 'delete') THEN 'bad_action'
            WHEN lower(trim(action)) IN ('create', 'edit') AND page IS NULL THEN 'no_page' END) IS NULL
),
decided AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY corpus, title ORDER BY event_time DESC, rev_id DESC) = 1),
dump_titled AS (
  SELECT corpus, nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title, page FROM dump_lines
),
current_pages AS (
  SELECT corpus, page FROM decided WHERE action <> 'delete'
  UNION ALL
  SELECT DISTINCT t.corpus, t.page FROM dump_titled t
  WHERE t.title IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM decided d WHERE d.corpus = t.corpus AND d.title = t.title)
),
titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM (SELECT 0 AS line_id, corpus, page FROM current_pages)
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
r1 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r0 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
d_titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM dump_lines
),
d_lines AS (
  SELECT line_id, corpus, title, page,
         list_sort(list_distinct(list_filter(list_transform(
           list_filter(regexp_extract_all(page, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1),
                       lambda x: NOT contains(x, ':') AND NOT starts_with(x, '#')),
           lambda x: regexp_replace((CASE WHEN split_part(split_part(x, '#', 1), '|', 1)[1:1] = 'ß' THEN 'SS' ELSE upper(split_part(split_part(x, '#', 1), '|', 1)[1:1]) END) || split_part(split_part(x, '#', 1), '|', 1)[2:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: x <> ''))) AS links
  FROM d_titled
  WHERE title IS NOT NULL AND NOT contains(title, ':')
),
d_pages AS (
  SELECT corpus, title, min(links) AS links FROM d_lines GROUP BY corpus, title
),
d_edges AS (
  SELECT corpus, title AS src, unnest(links) AS dst, CAST(len(links) AS INTEGER) AS out_degree
  FROM d_pages
),
d_nodes AS (
  SELECT corpus, title FROM d_pages UNION SELECT corpus, dst FROM d_edges
),
d_r0 AS (SELECT corpus, title, 1.0::DOUBLE AS rank FROM d_pages),
d_r1 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM d_nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM d_edges e JOIN d_r0 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
before AS (SELECT corpus, title, CAST(floor(rank * 100000 + 0.000001) AS BIGINT) AS before_key FROM d_r1),
after AS (SELECT corpus, title, CAST(floor(rank * 100000 + 0.000001) AS BIGINT) AS after_key FROM r1)
SELECT coalesce(b.corpus, a.corpus) AS corpus, coalesce(b.title, a.title) AS title,
       b.before_key, a.after_key, a.after_key - b.before_key AS delta
FROM before b FULL OUTER JOIN after a ON a.corpus = b.corpus AND a.title = b.title
