WITH titled AS (
  SELECT line_id, corpus, page,
         nullif(regexp_extract(page, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1), '') AS title
  FROM dump_lines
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
r2 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r1 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r3 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r2 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r4 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r3 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r5 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r4 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r6 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r5 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r7 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r6 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r8 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r7 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r9 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r8 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
),
r10 AS (
  SELECT n.corpus, n.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0) AS rank
  FROM nodes n LEFT JOIN (
    SELECT e.corpus, e.dst, sum(p.rank / e.out_degree) AS total
    FROM edges e JOIN r9 p ON p.corpus = e.corpus AND p.title = e.src
    GROUP BY e.corpus, e.dst
  ) s ON s.corpus = n.corpus AND s.dst = n.title
)
SELECT c.corpus, 1 AS iteration,
  (SELECT count(*) FROM r1 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r1 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r0 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r1 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r0 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r1 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r0 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 2 AS iteration,
  (SELECT count(*) FROM r2 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r2 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r1 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r2 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r1 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r2 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r1 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 3 AS iteration,
  (SELECT count(*) FROM r3 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r3 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r2 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r3 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r2 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r3 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r2 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 4 AS iteration,
  (SELECT count(*) FROM r4 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r4 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r3 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r4 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r3 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r4 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r3 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 5 AS iteration,
  (SELECT count(*) FROM r5 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r5 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r4 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r5 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r4 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r5 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r4 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 6 AS iteration,
  (SELECT count(*) FROM r6 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r6 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r5 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r6 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r5 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r6 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r5 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 7 AS iteration,
  (SELECT count(*) FROM r7 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r7 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r6 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r7 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r6 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r7 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r6 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 8 AS iteration,
  (SELECT count(*) FROM r8 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r8 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r7 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r8 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r7 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r8 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r7 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 9 AS iteration,
  (SELECT count(*) FROM r9 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r9 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r8 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r9 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r8 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r9 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r8 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
UNION ALL
SELECT c.corpus, 10 AS iteration,
  (SELECT count(*) FROM r10 x WHERE x.corpus = c.corpus) AS nodes,
  (SELECT sum(rank) FROM r10 x WHERE x.corpus = c.corpus) AS rank_sum,
  coalesce((SELECT sum(p.rank) FROM r9 p WHERE p.corpus = c.corpus
            AND NOT EXISTS (SELECT 1 FROM pages g WHERE g.corpus = p.corpus AND g.title = p.title AND len(g.links) > 0)), 0) AS lost,
  (SELECT sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r10 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r9 WHERE corpus = c.corpus) b ON a.title = b.title) AS l1_change,
  (SELECT max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) FROM (SELECT * FROM r10 WHERE corpus = c.corpus) a
     FULL OUTER JOIN (SELECT * FROM r9 WHERE corpus = c.corpus) b ON a.title = b.title) AS max_change
FROM (SELECT DISTINCT corpus FROM pages) c
