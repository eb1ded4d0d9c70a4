SELECT season, strength, count(*) AS shots, count(*) FILTER (WHERE event_type = 'goal') AS goals,
       (count(*) FILTER (WHERE event_type = 'goal')) / CAST(count(*) AS DOUBLE) AS goal_rate
FROM shots GROUP BY season, strength
