WITH parsed AS (
  SELECT line_id, corpus, step, line,
         strpos(line, chr(9)) AS tab,
         split_part(line, chr(9), 1) AS title,
         CASE WHEN strpos(line, chr(9)) > 0 THEN string_split(line[strpos(line, chr(9)) + 1:], '||') END AS fields
  FROM adjacency_lines
),
checked AS (
  SELECT *, fields[1] AS rank_field,
         CASE WHEN len(fields) >= 2 THEN fields[2] END AS count_field,
         CASE WHEN len(fields) >= 2 THEN fields[3:] ELSE []::VARCHAR[] END AS links
  FROM parsed
),
classified AS (
  SELECT *, CASE
    WHEN tab = 0 OR tab IS NULL THEN 'no_tab'
    WHEN title = '' THEN 'empty_title'
    WHEN NOT regexp_full_match(rank_field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_rank'
    WHEN count_field IS NULL OR NOT regexp_full_match(count_field, '[0-9]+')
         OR TRY_CAST(count_field AS HUGEINT) IS DISTINCT FROM len(fields) - 2 THEN 'bad_count'
    WHEN list_contains(links, '') THEN 'empty_link'
  END AS reason
  FROM checked
)
SELECT line_id, corpus, reason, line FROM classified WHERE reason IS NOT NULL
