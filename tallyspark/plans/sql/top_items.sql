SELECT CAST(row_number() OVER (ORDER BY total_interactions DESC, item_id) AS INTEGER) AS "rank",
       item_id, total_interactions
FROM item_counts
QUALIFY "rank" <= 10
