WITH events AS (SELECT DISTINCT * FROM page_events)
SELECT event_id, corpus, title, event_time, ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM events WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000
