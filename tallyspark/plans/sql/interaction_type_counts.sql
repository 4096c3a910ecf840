SELECT interaction_type, count(*) AS interactions, count(DISTINCT user_id) AS distinct_users
FROM valid_events GROUP BY interaction_type
