SELECT game_id, play_idx, x, y, distance FROM shots
