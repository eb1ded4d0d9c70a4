SELECT p.season, p.game_type, g.game_idx, p.play_idx, p.game_id, g.n_plays, p.event_id, p.event_type,
       p.period, p.time_in_period, p.owner_team_id, p.x, p.y,
       TRY_CAST(json_extract_string(g.body, '$.gameDate') AS DATE) AS game_date,
       json_extract_string(g.body, '$.homeTeam.abbrev') AS home_abbrev,
       json_extract_string(g.body, '$.awayTeam.abbrev') AS away_abbrev,
       CAST(json_extract(g.body, '$.homeTeam.score') AS INTEGER) AS home_score,
       CAST(json_extract(g.body, '$.awayTeam.score') AS INTEGER) AS away_score
FROM plays p
JOIN (SELECT game_id, n_plays, body,
             CAST(row_number() OVER (PARTITION BY season, game_type ORDER BY game_id) - 1 AS INTEGER) AS game_idx
      FROM games) g ON g.game_id = p.game_id
WHERE p.season = 2016 AND p.game_type = '02' AND g.game_idx = 0 AND p.play_idx = 0
