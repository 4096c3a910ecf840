SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, interaction_type,
       count(*) AS interactions, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT item_id) AS distinct_items
FROM valid_events GROUP BY 1, 2
