SELECT CAST(user_id AS BIGINT) AS user_id,
       last(interaction_type ORDER BY ingest_timestamp, _id) FILTER (WHERE interaction_type IS NOT NULL)
         AS last_interaction_type,
       CAST(last(item_id ORDER BY ingest_timestamp, _id) FILTER (WHERE item_id IS NOT NULL) AS BIGINT)
         AS last_item_id,
       last("timestamp" ORDER BY ingest_timestamp, _id) FILTER (WHERE "timestamp" IS NOT NULL)
         AS last_event_time
FROM interaction_archive WHERE user_id IS NOT NULL GROUP BY 1
