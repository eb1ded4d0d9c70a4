SELECT game_id, play_idx, prior_play_idx, seconds_since_prior,
       coalesce(prior_type = 'shot-on-goal' AND owner_team_id = prior_owner
                AND seconds_since_prior BETWEEN 0 AND 3, false) AS is_rebound
FROM (
  SELECT game_id, play_idx, owner_team_id,
         lag(play_idx) OVER w AS prior_play_idx,
         lag(event_type) OVER w AS prior_type,
         lag(owner_team_id) OVER w AS prior_owner,
         CAST(secs - lag(secs) OVER w AS INTEGER) AS seconds_since_prior
  FROM (SELECT *, CASE WHEN regexp_matches(time_in_period, '^[0-9]+:[0-9]+$')
                       THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60
                            + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS secs
        FROM shots)
  WINDOW w AS (PARTITION BY game_id, period ORDER BY play_idx)
)
