SELECT season, game_type, game_id, play_idx, event_id, sort_order, time_in_period, period,
       situation_code, event_type, owner_team_id, is_home, team, x, y, shooter_id, shooter_name,
       goalie_id, goalie_name, shot_type, empty_net, strength
FROM shots
