SELECT item_id, total_interactions, CAST(total_interactions AS DOUBLE) AS average_interactions
FROM item_counts
