SELECT source_key, user_id, total_interactions, average_interactions, "timestamp",
       coalesce(user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id) > 1, false) AS conflicting
FROM stored_user_ids
