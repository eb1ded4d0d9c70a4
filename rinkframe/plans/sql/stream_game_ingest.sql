SELECT game_id, season, game_type, fetched_at, game_state, n_plays FROM games
