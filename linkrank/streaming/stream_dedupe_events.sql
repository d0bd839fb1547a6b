WITH events AS (SELECT DISTINCT * FROM page_events)
SELECT event_id, corpus, title, action, rev_id, event_time, ingest_time, page FROM events
