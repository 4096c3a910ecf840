SELECT item_id, total_interactions,
       CAST(total_interactions AS DOUBLE) / nullif(sum(total_interactions) OVER (), 0) AS share
FROM item_aggregates
