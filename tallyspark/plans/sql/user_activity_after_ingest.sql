SELECT "timestamp", user_id, interaction_type, interaction_count FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS interaction_count,
         row_number() OVER (PARTITION BY user_id ORDER BY interaction_type, item_id, "timestamp") AS rn
  FROM (SELECT user_id, interaction_type, item_id, "timestamp" FROM stored_raw
        UNION
        SELECT user_id, interaction_type, item_id, date_trunc('millisecond', "timestamp") FROM valid_events))
WHERE rn = 1
