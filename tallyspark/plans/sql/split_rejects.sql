SELECT topic, "partition", "offset", payload, interaction_type, "timestamp", user_id, item_id,
       (interaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
        AND item_id IS NOT NULL) AS valid
FROM parsed_log
