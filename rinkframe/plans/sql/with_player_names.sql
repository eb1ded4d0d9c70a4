SELECT game_id, play_idx, shooter_id, shooter_name, goalie_id, goalie_name FROM shots
