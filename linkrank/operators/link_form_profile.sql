WITH occ AS (
  SELECT line_id, corpus, CAST(generate_subscripts(l, 1) AS INTEGER) AS occurrence, unnest(l) AS raw
  FROM (SELECT line_id, corpus, regexp_extract_all(page, '\[\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\]\]', 1) AS l FROM dump_lines)
)
SELECT corpus, outcome, count(*) AS occurrences FROM (
  SELECT corpus, CASE WHEN contains(raw, ':') THEN 'colon'
                      WHEN starts_with(raw, '#') THEN 'section'
                      WHEN list_transform([raw], lambda x: regexp_replace((CASE WHEN split_part(split_part(x, '#', 1), '|', 1)[1:1] = 'ß' THEN 'SS' ELSE upper(split_part(split_part(x, '#', 1), '|', 1)[1:1]) END) || split_part(split_part(x, '#', 1), '|', 1)[2:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))[1] = '' THEN 'empty'
                      ELSE 'kept' END AS outcome
  FROM occ
) GROUP BY corpus, outcome
