SELECT source_table, CAST(id AS VARCHAR) AS id, CAST(count(*) AS INTEGER) AS total_interactions,
       CAST(count(*) AS DOUBLE) AS average_interactions, count(DISTINCT event) AS stored_events
FROM (SELECT unnest(['user_aggregates', 'item_aggregates']) AS source_table,
             unnest([CAST(user_id AS BIGINT), CAST(item_id AS BIGINT)]) AS id,
             {'u': CAST(user_id AS BIGINT), 'k': interaction_type, 'i': CAST(item_id AS BIGINT),
              't': date_trunc('millisecond', "timestamp")} AS event
      FROM interaction_archive
      WHERE user_id = floor(user_id) AND item_id = floor(item_id) AND interaction_type IS NOT NULL
        AND "timestamp" IS NOT NULL)
GROUP BY source_table, id
