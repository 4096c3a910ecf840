SELECT interaction_type, count(*) AS documents, count(DISTINCT user_id) AS distinct_users
FROM interaction_archive GROUP BY interaction_type
