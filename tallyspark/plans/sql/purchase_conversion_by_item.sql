SELECT item_id, count(*) FILTER (WHERE interaction_type = 'view') AS views,
       count(*) FILTER (WHERE interaction_type = 'click') AS clicks,
       count(*) FILTER (WHERE interaction_type = 'purchase') AS purchases,
       CAST(count(*) FILTER (WHERE interaction_type = 'purchase') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE interaction_type = 'view'), 0) AS conversion
FROM valid_events GROUP BY item_id
