SELECT user_id, interaction_type, item_id, date_trunc('millisecond', "timestamp") AS "timestamp",
       count(DISTINCT "timestamp") AS distinct_event_times, count(*) AS messages
FROM valid_events GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT "timestamp") >= 2
