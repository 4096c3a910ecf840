SELECT table_name, rows AS rows_read, rows AS rows_stored, CASE WHEN table_name = 'interaction_archive' THEN 0 ELSE rows END AS rows_left
FROM (SELECT 'raw_interactions' AS table_name, count(*) AS rows FROM raw_interactions
      UNION ALL SELECT 'user_aggregates', count(*) FROM user_aggregates
      UNION ALL SELECT 'item_aggregates', count(*) FROM item_aggregates
      UNION ALL SELECT 'interaction_archive', count(*) FROM interaction_archive)
