SELECT item_id, total_interactions, average_interactions, "timestamp" FROM item_aggregates
