SELECT user_id, interaction_type, item_id, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM merged_raw
