SELECT game_id, play_idx, owner_team_id, event_type,
       CASE WHEN owner_team_id IS NOT NULL THEN
         CAST(sum(CASE WHEN event_type = 'penalty' THEN 1 ELSE 0 END)
              OVER (PARTITION BY game_id, owner_team_id ORDER BY play_idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS penalties_so_far
FROM plays
