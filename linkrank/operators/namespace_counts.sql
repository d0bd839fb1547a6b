WITH titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM dump_lines
)
SELECT corpus, split_part(title, ':', 1) AS namespace, count(*) AS lines
FROM titled WHERE contains(title, ':') GROUP BY corpus, split_part(title, ':', 1)
