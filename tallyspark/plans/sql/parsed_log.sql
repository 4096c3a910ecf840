-- Common table expressions: every log message parsed by the event rules, and the valid ones.
-- A payload counts only when it is one JSON object; ids must be JSON integers within 64 bits,
-- the type a JSON string, the time an ISO-8601 string (zoneless means UTC) or epoch seconds.
log_payloads AS (
  SELECT topic, "partition", "offset", "timestamp" AS ingest_timestamp, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS payload
  FROM interaction_log),
log_docs AS (
  SELECT *,
         CASE WHEN regexp_matches(payload, '^[ \t\r\n]*\{') AND regexp_matches(payload, '\}[ \t\r\n]*$')
                   AND json_valid(payload) THEN payload::JSON END AS doc
  FROM log_payloads),
log_members AS (
  SELECT *,
         json_type(doc, '$.user_id') AS k_user, json_extract_string(doc, '$.user_id') AS s_user,
         json_type(doc, '$.item_id') AS k_item, json_extract_string(doc, '$.item_id') AS s_item,
         json_type(doc, '$.interaction_type') AS k_type,
         json_extract_string(doc, '$.interaction_type') AS s_type,
         json_type(doc, '$.timestamp') AS k_time, json_extract_string(doc, '$.timestamp') AS s_time
  FROM log_docs),
log_times AS (
  SELECT *,
         regexp_extract(s_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$',
                        ['d', 'hm', 's', 'f', 'z']) AS t
  FROM log_members),
parsed_log AS (
  SELECT topic, "partition", "offset", ingest_timestamp, value, payload, doc IS NOT NULL AS doc_ok,
         CASE WHEN k_type = 'VARCHAR' THEN s_type END AS interaction_type,
         CASE WHEN k_time = 'VARCHAR' AND t.d <> ''
                THEN try_cast(t.d || 'T' || t.hm || CASE WHEN t.s = '' THEN ':00' ELSE t.s END
                              || CASE WHEN t.z = '' THEN 'Z' ELSE t.z END AS TIMESTAMPTZ)
              WHEN k_time IN ('BIGINT', 'UBIGINT')
                   AND try_cast(s_time AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN to_timestamp(try_cast(s_time AS BIGINT)) END AS "timestamp",
         CASE WHEN k_user IN ('BIGINT', 'UBIGINT') THEN try_cast(s_user AS BIGINT) END AS user_id,
         CASE WHEN k_item IN ('BIGINT', 'UBIGINT') THEN try_cast(s_item AS BIGINT) END AS item_id,
         CASE WHEN k_user IN ('BIGINT', 'UBIGINT') THEN try_cast(s_user AS BIGINT)
              WHEN k_user = 'DOUBLE' AND try_cast(s_user AS DOUBLE) = floor(try_cast(s_user AS DOUBLE))
                THEN try_cast(try_cast(s_user AS DOUBLE) AS BIGINT)
              WHEN k_user = 'VARCHAR' AND regexp_full_match(s_user, '-?[0-9]+')
                THEN try_cast(s_user AS BIGINT) END AS whole_user_id,
         CASE WHEN k_item IN ('BIGINT', 'UBIGINT') THEN try_cast(s_item AS BIGINT)
              WHEN k_item = 'DOUBLE' AND try_cast(s_item AS DOUBLE) = floor(try_cast(s_item AS DOUBLE))
                THEN try_cast(try_cast(s_item AS DOUBLE) AS BIGINT)
              WHEN k_item = 'VARCHAR' AND regexp_full_match(s_item, '-?[0-9]+')
                THEN try_cast(s_item AS BIGINT) END AS whole_item_id
  FROM log_times),
valid_events AS (
  SELECT * FROM parsed_log
  WHERE interaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
    AND item_id IS NOT NULL),
user_counts AS (
  SELECT user_id, count(*) AS total_interactions FROM valid_events GROUP BY user_id),
item_counts AS (
  SELECT item_id, count(*) AS total_interactions FROM valid_events GROUP BY item_id),
stored_raw AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, interaction_type, CAST(item_id AS BIGINT) AS item_id,
         "timestamp"
  FROM raw_interactions),
stored_user_ids AS (
  SELECT user_id AS source_key,
         CASE WHEN regexp_full_match(user_id, '-?[0-9]+') THEN try_cast(user_id AS BIGINT)
              WHEN regexp_full_match(user_id, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND try_cast(user_id AS DOUBLE) = floor(try_cast(user_id AS DOUBLE))
                   AND try_cast(user_id AS DOUBLE) >= -9.223372036854775808e18
                   AND try_cast(user_id AS DOUBLE) < 9.223372036854775808e18
                THEN CAST(try_cast(user_id AS DOUBLE) AS BIGINT) END AS user_id,
         CAST(total_interactions AS BIGINT) AS total_interactions, average_interactions, "timestamp"
  FROM user_aggregates),
stored_item_ids AS (
  SELECT item_id AS source_key,
         CASE WHEN regexp_full_match(item_id, '-?[0-9]+') THEN try_cast(item_id AS BIGINT)
              WHEN regexp_full_match(item_id, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND try_cast(item_id AS DOUBLE) = floor(try_cast(item_id AS DOUBLE))
                   AND try_cast(item_id AS DOUBLE) >= -9.223372036854775808e18
                   AND try_cast(item_id AS DOUBLE) < 9.223372036854775808e18
                THEN CAST(try_cast(item_id AS DOUBLE) AS BIGINT) END AS item_id,
         CAST(total_interactions AS BIGINT) AS total_interactions, average_interactions, "timestamp"
  FROM item_aggregates),
merged_raw AS (
  SELECT user_id, interaction_type, item_id, "timestamp" FROM stored_raw
  UNION
  SELECT user_id, interaction_type, item_id, date_trunc('millisecond', "timestamp") FROM valid_events)
