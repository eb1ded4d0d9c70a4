, profiles AS (
  SELECT DISTINCT player_id, fetched_at,
         json_extract_string(body, '$.firstName.default') AS first_name,
         json_extract_string(body, '$.lastName.default') AS last_name,
         json_extract_string(body, '$.position') AS position,
         TRY_CAST(json_extract(body, '$.currentTeamId') AS BIGINT) AS team_id,
         TRY_CAST(json_extract(body, '$.sweaterNumber') AS INTEGER) AS sweater_number
  FROM player_valid
), places AS (
  SELECT *,
         row_number() OVER (PARTITION BY player_id ORDER BY fetched_at)
         - row_number() OVER (PARTITION BY player_id, first_name, last_name, position, team_id, sweater_number ORDER BY fetched_at) AS run
  FROM profiles
), versions AS (
  SELECT player_id, min(fetched_at) AS valid_from, first_name, last_name, position, team_id, sweater_number
  FROM places
  GROUP BY player_id, run, first_name, last_name, position, team_id, sweater_number
), spans AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, lag(valid_from) OVER w IS NULL AS is_first
  FROM versions
  WINDOW w AS (PARTITION BY player_id ORDER BY valid_from)
), taken AS (
  SELECT s.shooter_id, CAST(CAST(json_extract_string(g.body, '$.startTimeUTC') AS TIMESTAMPTZ) AS TIMESTAMP) AS began
  FROM shots s JOIN games g USING (game_id)
)
SELECT v.player_id, v.valid_from, v.valid_to, v.first_name, v.last_name, v.position, v.team_id, v.sweater_number,
       count(t.shooter_id) AS shots
FROM spans v
LEFT JOIN taken t
  ON t.shooter_id = v.player_id AND t.began IS NOT NULL AND (v.is_first OR t.began >= CAST(v.valid_from AS TIMESTAMP))
 AND (v.valid_to IS NULL OR t.began < CAST(v.valid_to AS TIMESTAMP))
GROUP BY ALL
