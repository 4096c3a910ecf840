, added AS (
  SELECT ingest_timestamp::TIMESTAMPTZ::DATE AS ingest_date, "timestamp"::DATE AS event_date, user_id, count(*) AS n
  FROM valid_events GROUP BY ALL),
first_runs AS (
  SELECT event_date, min(ingest_date) AS ingest_date, count(*) AS runs FROM added GROUP BY event_date, user_id),
runs AS (
  SELECT ingest_date, event_date, sum(n) AS added_interactions FROM added GROUP BY ALL),
fresh AS (
  SELECT ingest_date, event_date, count(*) AS users FROM first_runs GROUP BY ALL)
SELECT ingest_date, event_date, added_interactions::BIGINT AS added_interactions,
       (sum(added_interactions) OVER so_far)::BIGINT AS interactions_after,
       (sum(coalesce(users, 0)) OVER so_far)::BIGINT AS users_after
FROM runs LEFT JOIN fresh USING (ingest_date, event_date)
WINDOW so_far AS (PARTITION BY event_date ORDER BY ingest_date)
