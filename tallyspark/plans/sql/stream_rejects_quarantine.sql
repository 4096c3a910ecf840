SELECT topic, "partition", "offset", payload, ingest_timestamp FROM parsed_log
WHERE interaction_type IS NULL OR "timestamp" IS NULL OR user_id IS NULL OR item_id IS NULL
