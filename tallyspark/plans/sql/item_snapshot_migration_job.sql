SELECT source_key, item_id, total_interactions, average_interactions, "timestamp",
       coalesce(item_id IS NOT NULL AND count(*) OVER (PARTITION BY item_id) > 1, false) AS conflicting
FROM stored_item_ids
