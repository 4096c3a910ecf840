SELECT user_id, total_interactions, average_interactions, "timestamp" FROM user_aggregates
