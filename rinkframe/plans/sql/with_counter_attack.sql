SELECT game_id, play_idx, t.i AS turnover_play_idx,
       CAST(secs - t.s AS INTEGER) AS seconds_since_turnover,
       coalesce(((t.k = 'takeaway' AND t.o = owner_team_id)
                 OR (t.k = 'giveaway' AND t.o IS NOT NULL AND owner_team_id IS NOT NULL AND t.o <> owner_team_id))
                AND secs - t.s BETWEEN 0 AND 5, false) AS is_counter_attack
FROM (
  SELECT game_id, play_idx, event_type, owner_team_id, secs,
         last(CASE WHEN event_type IN ('takeaway', 'giveaway')
                   THEN struct_pack(i := play_idx, k := event_type, o := owner_team_id, s := secs) END
              IGNORE NULLS) OVER (PARTITION BY game_id, period ORDER BY play_idx
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t
  FROM (SELECT *, CASE WHEN regexp_matches(time_in_period, '^[0-9]+:[0-9]+$')
                       THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60
                            + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS secs
        FROM plays
        WHERE event_type IN ('takeaway', 'giveaway', 'goal', 'shot-on-goal'))
)
WHERE event_type IN ('goal', 'shot-on-goal')
