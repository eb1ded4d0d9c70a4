SELECT season, team_id, count(*) AS games,
       CAST(sum(sf) AS BIGINT) AS shots_for, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(sa) AS BIGINT) AS shots_against, CAST(sum(ga) AS BIGINT) AS goals_against
FROM (
  SELECT g.season, g.game_id, side.team_id,
         (SELECT count(*) FROM shots s WHERE s.game_id = g.game_id AND s.owner_team_id = side.team_id) AS sf,
         (SELECT count(*) FROM shots s WHERE s.game_id = g.game_id AND s.owner_team_id = side.team_id AND s.event_type = 'goal') AS gf,
         (SELECT count(*) FROM shots s WHERE s.game_id = g.game_id AND s.owner_team_id = side.opp_id) AS sa,
         (SELECT count(*) FROM shots s WHERE s.game_id = g.game_id AND s.owner_team_id = side.opp_id AND s.event_type = 'goal') AS ga
  FROM games g,
       (SELECT CAST(json_extract(g.body, '$.homeTeam.id') AS BIGINT) AS team_id,
               CAST(json_extract(g.body, '$.awayTeam.id') AS BIGINT) AS opp_id
        UNION ALL
        SELECT CAST(json_extract(g.body, '$.awayTeam.id') AS BIGINT),
               CAST(json_extract(g.body, '$.homeTeam.id') AS BIGINT)) side
  WHERE side.team_id IS NOT NULL
)
GROUP BY season, team_id
