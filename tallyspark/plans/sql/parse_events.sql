SELECT interaction_type, "timestamp", user_id, item_id FROM parsed_log
