SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(l) AS log_events, count(s) AS stored_events,
       count(*) FILTER (s IS NULL) AS missing_events, count(*) FILTER (l IS NULL) AS extra_events
FROM (SELECT DISTINCT CAST(user_id AS DOUBLE) AS user_id, interaction_type, CAST(item_id AS DOUBLE) AS item_id,
             date_trunc('millisecond', "timestamp") AS "timestamp", 1 AS l FROM valid_events)
FULL JOIN (SELECT DISTINCT user_id, interaction_type, item_id, "timestamp", 1 AS s FROM raw_interactions)
     USING (user_id, interaction_type, item_id, "timestamp")
GROUP BY event_date
