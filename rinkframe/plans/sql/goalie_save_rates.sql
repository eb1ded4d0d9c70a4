SELECT s.season, s.goalie_id, p.first_name AS goalie_name, s.shots_faced, s.goals_against,
       1 - s.goals_against / CAST(s.shots_faced AS DOUBLE) AS save_rate
FROM (SELECT season, goalie_id, count(*) AS shots_faced, count(*) FILTER (WHERE event_type = 'goal') AS goals_against
      FROM shots WHERE goalie_id IS NOT NULL GROUP BY ALL) s
LEFT JOIN players p ON p.player_id = s.goalie_id
