WITH events AS (SELECT DISTINCT * FROM page_events)
SELECT event_id, corpus, reason, action, title FROM (
  SELECT *, CASE WHEN title IS NULL THEN 'no_title'
            WHEN lower(trim(action)) NOT IN ('create', 'edit', 'delete') THEN 'bad_action'
            WHEN lower(trim(action)) IN ('create', 'edit') AND page IS NULL THEN 'no_page' END AS reason FROM events
) WHERE reason IS NOT NULL
