SELECT DISTINCT user_id, interaction_type, item_id, date_trunc('millisecond', "timestamp") AS "timestamp"
FROM valid_events
