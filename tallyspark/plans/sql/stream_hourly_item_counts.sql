SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) + INTERVAL 1 HOUR AS window_end,
       item_id, count(*) AS interaction_count
FROM valid_events GROUP BY 1, 2, 3
