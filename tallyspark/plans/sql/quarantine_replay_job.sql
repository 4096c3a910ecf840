SELECT user_id, interaction_type, item_id, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM (SELECT user_id, interaction_type, item_id, "timestamp" FROM merged_raw
      UNION
      SELECT whole_user_id, interaction_type, whole_item_id, date_trunc('millisecond', "timestamp") FROM parsed_log
      WHERE whole_user_id IS NOT NULL AND interaction_type IS NOT NULL AND whole_item_id IS NOT NULL
        AND "timestamp" IS NOT NULL)
