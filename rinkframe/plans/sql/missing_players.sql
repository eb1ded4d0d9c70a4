SELECT player_id,
       CASE WHEN bool_or(role = 'shooter') AND bool_or(role = 'goalie') THEN 'both'
            WHEN bool_or(role = 'shooter') THEN 'shooter' ELSE 'goalie' END AS role,
       count(*) AS citations
FROM (
  SELECT shooter_id AS player_id, 'shooter' AS role FROM team_shots WHERE shooter_id IS NOT NULL
  UNION ALL
  SELECT goalie_id, 'goalie' FROM team_shots WHERE goalie_id IS NOT NULL
) c
WHERE player_id NOT IN (SELECT player_id FROM players)
GROUP BY player_id
