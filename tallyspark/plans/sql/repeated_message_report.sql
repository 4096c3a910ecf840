SELECT any_value(payload) AS payload, count(*) AS deliveries, min(ingest_timestamp) AS first_ingest_time,
       max(ingest_timestamp) AS last_ingest_time,
       bool_and(interaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
                AND item_id IS NOT NULL) AS valid
FROM parsed_log WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
