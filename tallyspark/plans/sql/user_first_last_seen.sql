SELECT user_id, min("timestamp") AS first_event_time, max("timestamp") AS last_event_time,
       min(ingest_timestamp) AS first_ingest_time, max(ingest_timestamp) AS last_ingest_time,
       count(*) AS interactions
FROM valid_events GROUP BY user_id
