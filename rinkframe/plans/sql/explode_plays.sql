SELECT season, game_type, game_id, play_idx, home_team_id, away_team_id, home_team, away_team,
       event_id, sort_order, time_in_period, period, situation_code, event_type, owner_team_id,
       x, y, shot_type, shooter_id, goalie_id
FROM plays
