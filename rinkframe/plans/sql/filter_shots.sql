SELECT season, game_type, game_id, play_idx, event_type, period, owner_team_id, x, y, shot_type,
       shooter_id, goalie_id
FROM plays WHERE event_type IN ('goal', 'shot-on-goal')
