SELECT game_id, play_idx, situation_code, owner_team_id, strength FROM team_shots
