SELECT game_id, play_idx, season, event_type, x, y FROM shots WHERE x IS NOT NULL AND y IS NOT NULL
