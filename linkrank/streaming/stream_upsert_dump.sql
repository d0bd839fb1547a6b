WITH events AS (SELECT DISTINCT * FROM page_events),
valid AS (
  SELECT corpus, replace(title, '&', '&amp;') AS title, lower(trim(action)) AS action,
         event_time, rev_id, page
  FROM events WHERE (CASE WHEN title IS NULL THEN 'no_title'
            WHEN lower(trim(action)) NOT IN ('create', 'edit', 'delete') THEN 'bad_action'
            WHEN lower(trim(action)) IN ('create', 'edit') AND page IS NULL THEN 'no_page' END) IS NULL
),
decided AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY corpus, title ORDER BY event_time DESC, rev_id DESC) = 1),
titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM dump_lines
)
SELECT corpus, title, page, rev_id FROM decided WHERE action <> 'delete'
UNION ALL
SELECT DISTINCT t.corpus, t.title, t.page, NULL::BIGINT AS rev_id FROM titled t
WHERE t.title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM decided d WHERE d.corpus = t.corpus AND d.title = t.title)
