SELECT p.user_id, p.item_id, p."timestamp" AS purchase_time, c."timestamp" AS click_time
FROM (SELECT DISTINCT user_id, item_id, "timestamp" FROM valid_events WHERE interaction_type = 'purchase') p
ASOF LEFT JOIN (SELECT DISTINCT user_id, item_id, "timestamp" FROM valid_events WHERE interaction_type = 'click') c
  ON p.user_id = c.user_id AND p.item_id = c.item_id AND p."timestamp" >= c."timestamp"
