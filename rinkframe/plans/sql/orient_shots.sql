, sides AS (
  SELECT s.*, json_extract_string(r.p, '$.homeTeamDefendingSide') AS side
  FROM team_shots s JOIN play_rows r USING (game_id, play_idx)
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL
), turned AS (
  SELECT *, CASE WHEN side NOT IN ('left', 'right') OR side IS NULL THEN NULL
                 WHEN (side = 'left') = is_home THEN 1.0 ELSE -1.0 END AS sign
  FROM sides
)
SELECT game_id, play_idx, season, team, event_type, x * sign AS attack_x, y * sign AS attack_y,
       sqrt((89 - x * sign) ** 2 + y ** 2) AS distance,
       CASE WHEN sqrt((89 - x * sign) ** 2 + y ** 2) > 0
            THEN degrees(acos((89 - x * sign) / sqrt((89 - x * sign) ** 2 + y ** 2))) END AS angle
FROM turned
