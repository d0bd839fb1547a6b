WITH occ AS (
  SELECT line_id, corpus, CAST(generate_subscripts(l, 1) AS INTEGER) AS occurrence, unnest(l) AS raw
  FROM (SELECT line_id, corpus, regexp_extract_all(page, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1) AS l FROM dump_lines)
)
SELECT line_id, corpus, occurrence, raw FROM occ
