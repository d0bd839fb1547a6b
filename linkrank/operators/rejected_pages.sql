WITH titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM dump_lines
)
SELECT line_id, corpus, CASE WHEN title IS NULL THEN 'no_title' ELSE 'colon' END AS reason, title
FROM titled WHERE title IS NULL OR contains(title, ':')
