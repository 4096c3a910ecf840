SELECT CAST(timezone('UTC', ingest_timestamp) AS DATE) AS ingest_date, count(*) AS events,
       count(*) FILTER (WHERE lag < 0) AS ahead,
       count(*) FILTER (WHERE lag >= 0 AND lag < 1000000) AS under_1s,
       count(*) FILTER (WHERE lag >= 1000000 AND lag < 60000000) AS under_1m,
       count(*) FILTER (WHERE lag >= 60000000 AND lag < 3600000000) AS under_1h,
       count(*) FILTER (WHERE lag >= 3600000000 AND lag < 86400000000) AS under_1d,
       count(*) FILTER (WHERE lag >= 86400000000) AS over_1d
FROM (SELECT ingest_timestamp, epoch_us(ingest_timestamp) - epoch_us("timestamp") AS lag FROM valid_events)
GROUP BY 1
