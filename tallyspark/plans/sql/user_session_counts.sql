SELECT e.user_id, min(e.t) AS session_start, max(e.t) AS session_end, count(*) AS interactions
FROM (SELECT user_id, "timestamp" AS t FROM valid_events) e
JOIN (
  SELECT user_id, t, sum(new) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT user_id, t,
           CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                  OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS new
    FROM (SELECT DISTINCT user_id, "timestamp" AS t FROM valid_events))) s
  ON e.user_id = s.user_id AND e.t = s.t
GROUP BY e.user_id, s.session
