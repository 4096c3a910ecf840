SELECT max(total_interactions) AS max_interactions, min(total_interactions) AS min_interactions,
       CAST(coalesce(sum(total_interactions), 0) AS BIGINT) AS total_interactions
FROM item_counts
