, results AS (
  SELECT season, game_id, coalesce(json_extract_string(body, '$.gameOutcome.lastPeriodType') IN ('OT', 'SO'), false) AS extended,
         CAST(json_extract(body, '$.homeTeam.id') AS BIGINT) AS h, CAST(json_extract(body, '$.awayTeam.id') AS BIGINT) AS a,
         json_extract_string(body, '$.homeTeam.name.default') AS hn, json_extract_string(body, '$.awayTeam.name.default') AS an,
         CAST(json_extract(body, '$.homeTeam.score') AS INTEGER) AS hs, CAST(json_extract(body, '$.awayTeam.score') AS INTEGER) AS vs
  FROM games WHERE game_type = '02' AND game_state = 'OFF'
), rows AS (
  SELECT season, game_id, extended, h AS team_id, hn AS name, hs AS f, vs AS g FROM results WHERE h IS NOT NULL AND a IS NOT NULL AND hs <> vs
  UNION ALL
  SELECT season, game_id, extended, a, an, vs, hs FROM results WHERE h IS NOT NULL AND a IS NOT NULL AND hs <> vs
), records AS (
  SELECT season, team_id, count(*) AS games, count(*) FILTER (f > g) AS wins,
         count(*) FILTER (f < g AND NOT extended) AS losses, count(*) FILTER (f < g AND extended) AS overtime_losses,
         CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(g) AS BIGINT) AS goals_against, max(game_id) AS last_game
  FROM rows GROUP BY season, team_id
)
SELECT r.season, CAST(1 + (SELECT count(*) FROM records o WHERE o.season = r.season AND 2 * o.wins + o.overtime_losses > 2 * r.wins + r.overtime_losses) AS INTEGER) AS rank,
       r.team_id, w.name AS team, r.games, r.wins, r.losses, r.overtime_losses, 2 * r.wins + r.overtime_losses AS points,
       r.goals_for, r.goals_against
FROM records r JOIN rows w ON w.season = r.season AND w.team_id = r.team_id AND w.game_id = r.last_game
