SELECT reason, count(*) AS messages FROM (
  SELECT CASE WHEN payload IS NULL OR payload = '' THEN 'no_payload'
              WHEN NOT doc_ok THEN 'not_object'
              WHEN user_id IS NULL THEN 'user_id'
              WHEN item_id IS NULL THEN 'item_id'
              WHEN interaction_type IS NULL THEN 'interaction_type'
              WHEN "timestamp" IS NULL THEN 'timestamp' END AS reason
  FROM parsed_log)
WHERE reason IS NOT NULL GROUP BY reason
