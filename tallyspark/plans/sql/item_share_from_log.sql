SELECT item_id, total_interactions,
       CAST(total_interactions AS DOUBLE) / sum(total_interactions) OVER () AS share
FROM item_counts
