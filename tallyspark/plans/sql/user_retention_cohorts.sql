SELECT f.cohort_date, CAST(d.day - f.cohort_date AS INTEGER) AS days_since_first, count(*) AS active_users
FROM (SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM valid_events) d
JOIN (SELECT user_id, min(CAST(timezone('UTC', "timestamp") AS DATE)) AS cohort_date FROM valid_events GROUP BY user_id) f
  USING (user_id)
GROUP BY 1, 2
