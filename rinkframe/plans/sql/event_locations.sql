SELECT game_id, play_idx, season, period, time_in_period, event_type, owner_team_id, x, y
FROM plays WHERE x IS NOT NULL AND y IS NOT NULL
