SELECT season, is_rebound, count(*) AS shots, count(*) FILTER (WHERE event_type = 'goal') AS goals,
       (count(*) FILTER (WHERE event_type = 'goal')) / CAST(count(*) AS DOUBLE) AS goal_rate
FROM (
  SELECT season, event_type,
         coalesce(lag(event_type) OVER w = 'shot-on-goal' AND owner_team_id = lag(owner_team_id) OVER w
                  AND secs - lag(secs) OVER w BETWEEN 0 AND 3, false) AS is_rebound
  FROM (SELECT *, CASE WHEN regexp_matches(time_in_period, '^[0-9]+:[0-9]+$')
                       THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60
                            + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS secs
        FROM shots)
  WINDOW w AS (PARTITION BY game_id, period ORDER BY play_idx)
)
GROUP BY season, is_rebound
