SELECT topic, "partition", "offset",
       CASE WHEN k_time = 'VARCHAR' THEN s_time
            WHEN k_time IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(doc, '$.timestamp')::VARCHAR END
         AS time_text,
       "timestamp" AS event_time
FROM parsed_log JOIN log_members USING (topic, "partition", "offset")
