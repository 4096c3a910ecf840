SELECT interaction_type, "timestamp", CAST(user_id AS BIGINT) AS user_id, CAST(item_id AS BIGINT) AS item_id,
       count(*) AS copies, min(ingest_timestamp) AS first_ingest_time, max(ingest_timestamp) AS last_ingest_time
FROM interaction_archive
WHERE interaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
