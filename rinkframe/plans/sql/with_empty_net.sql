SELECT game_id, play_idx, is_home, situation_code, goalie_name, empty_net FROM shots
