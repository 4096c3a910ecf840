SELECT user_id, item_id, interaction_type, count(*) AS interactions,
       min("timestamp") AS first_event_time, max("timestamp") AS last_event_time
FROM valid_events GROUP BY user_id, item_id, interaction_type
