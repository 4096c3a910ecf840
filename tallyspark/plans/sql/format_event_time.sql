SELECT "timestamp",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END AS time_text
FROM raw_interactions
