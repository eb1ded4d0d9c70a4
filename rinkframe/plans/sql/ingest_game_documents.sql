SELECT game_id, season, game_type, fetched_at, game_state, n_plays, fetch_count, body FROM games
