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
),
valid AS (SELECT line, corpus, title, step, CAST(rank_field AS DOUBLE) AS rank, links FROM classified WHERE reason IS NULL),
grouped AS (
  SELECT corpus, title, count(DISTINCT line) AS versions,
         min(step) AS step, min(rank) AS rank, min(links) AS links
  FROM valid GROUP BY corpus, title
),
state AS (SELECT corpus, title, step, rank, links FROM grouped WHERE versions = 1),
snodes AS (
  SELECT corpus, title FROM state UNION SELECT corpus, unnest(links) FROM state
),
steps AS (SELECT corpus, max(step) AS step FROM state GROUP BY corpus),
s0 AS (SELECT corpus, title, rank FROM state),
s1 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(t.total, 0) AS rank
  FROM snodes n LEFT JOIN (
    SELECT st.corpus, d.dst, sum(p.rank / len(st.links)) AS total
    FROM state st, unnest(st.links) AS d(dst)
    JOIN s0 p ON p.corpus = st.corpus AND p.title = st.title
    GROUP BY st.corpus, d.dst
  ) t ON t.corpus = n.corpus AND t.dst = n.title
),
s2 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(t.total, 0) AS rank
  FROM snodes n LEFT JOIN (
    SELECT st.corpus, d.dst, sum(p.rank / len(st.links)) AS total
    FROM state st, unnest(st.links) AS d(dst)
    JOIN s1 p ON p.corpus = st.corpus AND p.title = st.title
    GROUP BY st.corpus, d.dst
  ) t ON t.corpus = n.corpus AND t.dst = n.title
),
s3 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(t.total, 0) AS rank
  FROM snodes n LEFT JOIN (
    SELECT st.corpus, d.dst, sum(p.rank / len(st.links)) AS total
    FROM state st, unnest(st.links) AS d(dst)
    JOIN s2 p ON p.corpus = st.corpus AND p.title = st.title
    GROUP BY st.corpus, d.dst
  ) t ON t.corpus = n.corpus AND t.dst = n.title
)
SELECT s.corpus, s.title, CAST(st.step + 3 AS INTEGER) AS step, s.rank, CAST(floor(s.rank * 100000 + 0.000001) AS BIGINT) AS rank_key
FROM s3 s JOIN steps st ON st.corpus = s.corpus
