SELECT topic, "partition", "offset", "timestamp", date_trunc('millisecond', "timestamp") AS stored_timestamp
FROM valid_events
