, timed AS (
  SELECT p.game_id, p.play_idx, p.season, p.period, p.event_type, p.owner_team_id,
         CASE WHEN regexp_full_match(p.time_in_period, '[0-9]+:[0-9]+')
              THEN TRY_CAST(split_part(p.time_in_period, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(p.time_in_period, ':', 2) AS INTEGER) END AS clock
  FROM plays p JOIN play_rows r ON r.game_id = p.game_id AND r.play_idx = p.play_idx
  WHERE p.period IS NOT NULL AND json_extract_string(r.p, '$.periodDescriptor.periodType') IS DISTINCT FROM 'SO'
), stops AS (
  SELECT *, count(*) FILTER (event_type = 'stoppage') OVER (PARTITION BY game_id, period ORDER BY play_idx) AS stops
  FROM timed
), puck AS (
  SELECT *,
         lag(play_idx) OVER w IS NULL OR event_type = 'faceoff' OR lag(event_type) OVER w IN ('goal', 'giveaway')
         OR lag(owner_team_id) OVER w <> owner_team_id OR lag(stops) OVER w <> stops AS starts
  FROM stops
  WHERE owner_team_id IS NOT NULL
    AND event_type IN ('faceoff', 'takeaway', 'giveaway', 'goal', 'shot-on-goal', 'missed-shot', 'blocked-shot')
  WINDOW w AS (PARTITION BY game_id, period ORDER BY play_idx)
), chained AS (
  SELECT *, max(CASE WHEN starts THEN play_idx END) OVER (PARTITION BY game_id, period ORDER BY play_idx) AS chain
  FROM puck
)
SELECT game_id, chain AS first_play_idx, max(play_idx) AS last_play_idx, any_value(season) AS season, period,
       any_value(owner_team_id) AS team_id, arg_min(event_type, play_idx) AS start_type, arg_max(event_type, play_idx) AS end_type,
       count(*) AS plays, count(*) FILTER (event_type NOT IN ('faceoff', 'takeaway', 'giveaway')) AS attempts,
       count(*) FILTER (event_type = 'goal') AS goals,
       (SELECT c.clock FROM timed c WHERE c.game_id = t.game_id AND c.play_idx = max(t.play_idx))
       - (SELECT c.clock FROM timed c WHERE c.game_id = t.game_id AND c.play_idx = t.chain) AS seconds
FROM chained t
GROUP BY game_id, period, chain
