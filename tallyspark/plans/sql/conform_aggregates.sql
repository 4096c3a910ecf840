SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(total_interactions AS INTEGER) AS total_interactions,
       CAST(total_interactions AS DOUBLE) AS average_interactions, CAST(NULL AS TIMESTAMPTZ) AS "timestamp"
FROM user_counts
