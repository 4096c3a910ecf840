SELECT "timestamp", user_id, interaction_type, interaction_count FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS interaction_count,
         row_number() OVER (PARTITION BY user_id ORDER BY interaction_type, item_id, "timestamp") AS rn
  FROM stored_raw)
WHERE rn = 1
