SELECT item_id, count(viewed) AS viewers, count(clicked) AS clickers,
       count(*) FILTER (purchased >= clicked) AS buyers
FROM (SELECT item_id, user_id, any_value(viewed) AS viewed,
             min("timestamp") FILTER (interaction_type = 'click' AND "timestamp" >= viewed) AS clicked,
             max("timestamp") FILTER (interaction_type = 'purchase') AS purchased
      FROM (SELECT *, min("timestamp") FILTER (interaction_type = 'view') OVER (PARTITION BY item_id, user_id) AS viewed
            FROM valid_events)
      GROUP BY item_id, user_id)
GROUP BY item_id
