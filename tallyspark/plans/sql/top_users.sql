SELECT CAST(row_number() OVER (ORDER BY total_interactions DESC, user_id) AS INTEGER) AS "rank",
       user_id, total_interactions,
       CAST(total_interactions AS DOUBLE) / (SELECT count(*) FROM valid_events) AS share
FROM user_counts
QUALIFY "rank" <= 10
