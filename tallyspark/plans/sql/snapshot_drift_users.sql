SELECT coalesce(s.user_id, l.user_id) AS user_id, coalesce(s.stored_rows, 0) AS stored_rows,
       s.stored_total, coalesce(l.total_interactions, 0) AS log_total,
       coalesce(s.stored_rows, 0) = 1 AND s.stored_total IS NOT DISTINCT FROM coalesce(l.total_interactions, 0)
         AS matches
FROM (SELECT user_id, count(*) AS stored_rows,
             CASE WHEN count(*) = 1 THEN max(total_interactions) END AS stored_total
      FROM stored_user_ids WHERE user_id IS NOT NULL GROUP BY user_id) s
FULL OUTER JOIN user_counts l ON s.user_id = l.user_id
