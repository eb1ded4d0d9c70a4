SELECT season, shot_type, count(*) AS shots,
       count(*) FILTER (WHERE event_type = 'goal') AS goals,
       count(*) FILTER (WHERE empty_net) AS empty_net_shots,
       (count(*) FILTER (WHERE event_type = 'goal')) / CAST(count(*) AS DOUBLE) AS goal_rate
FROM shots WHERE shot_type IS NOT NULL GROUP BY season, shot_type
