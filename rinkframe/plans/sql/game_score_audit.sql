SELECT game_id, season, doc_home_score, doc_away_score,
       hg + CASE WHEN hso > aso THEN 1 ELSE 0 END AS play_home_goals,
       ag + CASE WHEN aso > hso THEN 1 ELSE 0 END AS play_away_goals,
       doc_home_sog, doc_away_sog, play_home_sog, play_away_sog,
       coalesce(doc_home_score = hg + CASE WHEN hso > aso THEN 1 ELSE 0 END
                AND doc_away_score = ag + CASE WHEN aso > hso THEN 1 ELSE 0 END
                AND doc_home_sog = play_home_sog AND doc_away_sog = play_away_sog, false) AS consistent
FROM (
  SELECT g.game_id, g.season,
         CAST(json_extract(g.body, '$.homeTeam.score') AS INTEGER) AS doc_home_score,
         CAST(json_extract(g.body, '$.awayTeam.score') AS INTEGER) AS doc_away_score,
         CAST(json_extract(g.body, '$.homeTeam.sog') AS INTEGER) AS doc_home_sog,
         CAST(json_extract(g.body, '$.awayTeam.sog') AS INTEGER) AS doc_away_sog,
         count(p.play_idx) FILTER (WHERE p.event_type = 'goal' AND p.owner_team_id = p.home_team_id AND coalesce(p.period <> 5, true)) AS hg,
         count(p.play_idx) FILTER (WHERE p.event_type = 'goal' AND p.owner_team_id = p.away_team_id AND coalesce(p.period <> 5, true)) AS ag,
         count(p.play_idx) FILTER (WHERE p.event_type = 'goal' AND p.owner_team_id = p.home_team_id AND p.period = 5) AS hso,
         count(p.play_idx) FILTER (WHERE p.event_type = 'goal' AND p.owner_team_id = p.away_team_id AND p.period = 5) AS aso,
         count(p.play_idx) FILTER (WHERE p.event_type IN ('goal', 'shot-on-goal') AND p.owner_team_id = p.home_team_id AND coalesce(p.period <> 5, true)) AS play_home_sog,
         count(p.play_idx) FILTER (WHERE p.event_type IN ('goal', 'shot-on-goal') AND p.owner_team_id = p.away_team_id AND coalesce(p.period <> 5, true)) AS play_away_sog
  FROM games g LEFT JOIN plays p ON p.game_id = g.game_id
  WHERE g.game_state = 'OFF' AND json_type(g.body, '$.plays') = 'ARRAY'
  GROUP BY ALL
)
