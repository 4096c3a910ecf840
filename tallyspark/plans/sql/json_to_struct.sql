SELECT topic, "partition", "offset",
       CASE WHEN payload IS NULL OR payload = '' THEN NULL
            ELSE struct_pack(interaction_type := interaction_type, "timestamp" := "timestamp",
                             user_id := user_id, item_id := item_id) END AS event
FROM parsed_log
