SELECT topic, "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS lost_offsets
FROM (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before
      FROM log_payloads WHERE "offset" IS NOT NULL)
WHERE "offset" > before + 1
