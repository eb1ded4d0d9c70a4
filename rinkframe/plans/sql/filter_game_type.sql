SELECT game_id, play_idx, season, game_type, team, event_type, x, y
FROM shots WHERE substr(CAST(game_id AS VARCHAR), 5, 2) = '02'
