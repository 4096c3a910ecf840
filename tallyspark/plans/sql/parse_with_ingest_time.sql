SELECT interaction_type, "timestamp", user_id, item_id, ingest_timestamp FROM parsed_log
