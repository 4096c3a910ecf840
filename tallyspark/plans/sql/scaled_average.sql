SELECT user_id, total_interactions, CAST(total_interactions AS DOUBLE) AS average_interactions
FROM user_aggregates
