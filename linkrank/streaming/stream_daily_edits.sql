WITH events AS (SELECT DISTINCT * FROM page_events),
valid AS (
  SELECT corpus, replace(title, '&', '&amp;') AS title, lower(trim(action)) AS action,
         event_time, rev_id, page
  FROM events WHERE (CASE WHEN title IS NULL THEN 'no_title'
            WHEN lower(trim(action)) NOT IN ('create', 'edit', 'delete') THEN 'bad_action'
            WHEN lower(trim(action)) IN ('create', 'edit') AND page IS NULL THEN 'no_page' END) IS NULL
)
SELECT corpus, title, CAST(date_trunc('day', event_time AT TIME ZONE 'UTC') AS DATE) AS day,
       count(*) AS changes, count(*) FILTER (WHERE action = 'edit') AS edits
FROM valid GROUP BY ALL
