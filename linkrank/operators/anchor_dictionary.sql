WITH titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM dump_lines
),
occurrences AS (
  SELECT corpus, title, unnest(regexp_extract_all(page, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1)) AS x
  FROM titled
  WHERE title IS NOT NULL AND NOT contains(title, ':')
),
named AS (
  SELECT corpus, title,
         regexp_replace(CASE WHEN contains(x, '|') THEN x[instr(x, '|') + 1:] ELSE x END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label,
         regexp_replace((CASE WHEN split_part(split_part(x, '#', 1), '|', 1)[1:1] = 'ß' THEN 'SS' ELSE upper(split_part(split_part(x, '#', 1), '|', 1)[1:1]) END) || split_part(split_part(x, '#', 1), '|', 1)[2:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS target
  FROM occurrences
  WHERE NOT contains(x, ':') AND NOT starts_with(x, '#')
),
counted AS (
  SELECT corpus, label, target, count(DISTINCT title) AS pages
  FROM named
  WHERE label <> '' AND target <> ''
  GROUP BY corpus, label, target
)
SELECT corpus, label, target, pages, pages / sum(pages) OVER (PARTITION BY corpus, label) AS share FROM counted
