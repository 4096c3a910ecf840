SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_offsets,
       min(ingest_timestamp) AS first_ingest_time, max(ingest_timestamp) AS last_ingest_time
FROM log_payloads GROUP BY topic, "partition"
