SELECT user_id,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS avg_per_active_day
FROM valid_events GROUP BY user_id
