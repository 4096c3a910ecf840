SELECT lower(trim(interaction_type)) AS normalized_type, interaction_type, count(*) AS interactions,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY lower(trim(interaction_type))) AS share
FROM valid_events GROUP BY interaction_type
