SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS event_hour, interaction_type,
       count(*) AS interactions, count(DISTINCT user_id) AS distinct_users
FROM valid_events GROUP BY 1, 2
