WITH lines AS (
  SELECT corpus, dump_date, trim(split_part(line, chr(9), 1), ' ') AS printed,
         CASE WHEN contains(line, chr(9)) THEN substr(line, strpos(line, chr(9)) + 1) END AS title
  FROM report_lines
  WHERE corpus IS NOT NULL AND dump_date IS NOT NULL
),
reports AS (
  SELECT corpus, dump_date, row_number() OVER (PARTITION BY corpus ORDER BY dump_date DESC) AS age,
         count(*) OVER (PARTITION BY corpus) AS reports
  FROM (SELECT DISTINCT corpus, dump_date FROM lines)
),
best AS (
  SELECT corpus, age, title, max(try_cast(printed AS DECIMAL(38, 10))) AS rank
  FROM lines JOIN reports USING (corpus, dump_date)
  WHERE age <= 2 AND reports > 1 AND regexp_full_match(printed, '[0-9]+\.[0-9]+') AND title <> ''
  GROUP BY corpus, age, title
),
placed AS (
  SELECT corpus, age, title, rank() OVER (PARTITION BY corpus, age ORDER BY rank DESC) AS position FROM best
),
positions AS (
  SELECT corpus, title, max(position) FILTER (age = 2) AS old_position, max(position) FILTER (age = 1) AS new_position
  FROM placed GROUP BY corpus, title
)
SELECT corpus, title, old_position, new_position, old_position - new_position AS gained FROM positions
