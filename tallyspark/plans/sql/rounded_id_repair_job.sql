, known AS (
  SELECT 'user' AS kind, user_id AS id FROM valid_events UNION SELECT 'item', item_id FROM valid_events),
exact AS (
  SELECT kind, try_cast(CAST(id AS DOUBLE) AS BIGINT) AS rounded, min(id) AS id
  FROM known WHERE id >= 9007199254740992 OR id <= -9007199254740992
  GROUP BY ALL HAVING count(*) = 1)
SELECT DISTINCT coalesce(u.id, m.user_id) AS user_id, interaction_type, coalesce(i.id, m.item_id) AS item_id,
       "timestamp", "timestamp"::DATE AS event_date
FROM merged_raw m
LEFT JOIN exact u ON u.kind = 'user' AND u.rounded = m.user_id
LEFT JOIN exact i ON i.kind = 'item' AND i.rounded = m.item_id
