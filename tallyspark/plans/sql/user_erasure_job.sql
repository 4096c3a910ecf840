SELECT 'interaction_log' AS table_name, count(*) FILTER (whole_user_id = 11100) AS rows_removed,
       count(*) FILTER (whole_user_id IS DISTINCT FROM 11100) AS rows_kept FROM parsed_log
UNION ALL
SELECT 'raw_interactions', count(*) FILTER (user_id = 11100), count(*) FILTER (user_id IS DISTINCT FROM 11100)
FROM raw_interactions
UNION ALL
SELECT 'interaction_archive', count(*) FILTER (user_id = 11100), count(*) FILTER (user_id IS DISTINCT FROM 11100)
FROM interaction_archive
UNION ALL
SELECT 'user_aggregates', count(*) FILTER (user_id = 11100), count(*) FILTER (user_id IS DISTINCT FROM 11100)
FROM stored_user_ids
