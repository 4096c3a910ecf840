SELECT user_id, interaction_type, item_id, "timestamp" FROM merged_raw
