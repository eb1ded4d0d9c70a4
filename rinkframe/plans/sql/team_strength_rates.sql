, clocked AS (
  SELECT p.*, CASE WHEN regexp_matches(time_in_period, '^[0-9]+:[0-9]+$')
                   THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60 + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS secs
  FROM plays p JOIN play_rows r USING (game_id, play_idx)
  WHERE json_extract_string(r.p, '$.periodDescriptor.periodType') IS DISTINCT FROM 'SO'
), spans AS (
  SELECT *, CASE WHEN period IS NULL THEN 0 ELSE greatest(coalesce(lead(secs) OVER (PARTITION BY game_id, period ORDER BY play_idx) - secs, 0), 0) END AS span
  FROM clocked
), shares AS (
  SELECT *, home_team_id AS team_id, span AS s, 0 AS shot, 0 AS goal FROM spans WHERE span > 0
  UNION ALL SELECT *, away_team_id, span, 0, 0 FROM spans WHERE span > 0
  UNION ALL SELECT *, owner_team_id, 0, 1, CAST(event_type = 'goal' AS INTEGER) FROM spans WHERE event_type IN ('goal', 'shot-on-goal')
), labelled AS (
  SELECT *, substr(situation_code, 2, 1) > substr(situation_code, 3, 1) AS away_more,
         regexp_matches(situation_code, '^[0-9]{4}') AS usable
  FROM shares WHERE team_id IS NOT NULL
)
SELECT season, team_id,
       CASE WHEN NOT coalesce(usable, false) THEN 'Unknown'
            WHEN substr(situation_code, 2, 1) = substr(situation_code, 3, 1) THEN 'Even Strength'
            WHEN team_id IS DISTINCT FROM (CASE WHEN away_more THEN away_team_id ELSE home_team_id END) THEN 'Shorthanded'
            WHEN substr(situation_code, CASE WHEN away_more THEN 1 ELSE 4 END, 1) = '1' THEN 'Power Play'
            ELSE 'Empty Net Power Play' END AS strength,
       CAST(sum(s) AS BIGINT) AS seconds, CAST(sum(shot) AS BIGINT) AS shots, CAST(sum(goal) AS BIGINT) AS goals,
       CASE WHEN sum(s) > 0 THEN sum(shot) * 3600.0 / sum(s) END AS shots_per_hour,
       CASE WHEN sum(s) > 0 THEN sum(goal) * 3600.0 / sum(s) END AS goals_per_hour
FROM labelled GROUP BY ALL
