SELECT CAST(NULL AS BLOB) AS "key",
       encode('{"user_id": ' || user_id || ', "item_id": ' || item_id || ', "interaction_type": '
              || to_json(interaction_type) || ', "timestamp": "'
              || strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S')
              || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN ''
                      ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END
              || '"}') AS value,
       'output_topic_sink' AS topic
FROM (SELECT DISTINCT user_id, item_id, interaction_type, "timestamp" FROM valid_events)
