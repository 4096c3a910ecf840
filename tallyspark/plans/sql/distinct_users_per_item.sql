SELECT item_id, count(DISTINCT user_id) AS distinct_users, count(*) AS interactions
FROM valid_events GROUP BY item_id
