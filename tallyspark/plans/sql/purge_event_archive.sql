SELECT _id, interaction_type, "timestamp", user_id, item_id, ingest_timestamp FROM interaction_archive
WHERE false
