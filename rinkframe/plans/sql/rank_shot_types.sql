SELECT season, shot_type, shots, goals, empty_net_shots,
       CAST(row_number() OVER (PARTITION BY season ORDER BY shots DESC, shot_type COLLATE "C") AS INTEGER) AS shots_rank,
       CAST(row_number() OVER (PARTITION BY season ORDER BY goals DESC, shot_type COLLATE "C") AS INTEGER) AS goals_rank,
       CAST(row_number() OVER (PARTITION BY season ORDER BY empty_net_shots DESC, shot_type COLLATE "C") AS INTEGER) AS empty_net_rank
FROM (SELECT season, shot_type, count(*) AS shots,
             count(*) FILTER (WHERE event_type = 'goal') AS goals,
             count(*) FILTER (WHERE empty_net) AS empty_net_shots
      FROM shots WHERE shot_type IS NOT NULL GROUP BY season, shot_type)
