, bought AS (
  SELECT DISTINCT user_id, item_id FROM valid_events WHERE interaction_type = 'purchase'),
sizes AS (
  SELECT item_id, count(*) AS buyers FROM bought GROUP BY item_id),
shared AS (
  SELECT a.item_id, b.item_id AS related_item_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id),
scored AS (
  SELECT s.*, s.shared_buyers / (a.buyers + b.buyers - s.shared_buyers)::DOUBLE AS similarity
  FROM shared s JOIN sizes a ON a.item_id = s.item_id JOIN sizes b ON b.item_id = s.related_item_id)
SELECT item_id, CAST(row_number() OVER best AS INTEGER) AS rank, related_item_id, shared_buyers, similarity
FROM scored
WINDOW best AS (PARTITION BY item_id ORDER BY similarity DESC, related_item_id)
QUALIFY rank <= 10
