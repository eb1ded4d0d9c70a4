SELECT game_id, play_idx, owner_team_id, home_team_id, away_team_id, is_home, team FROM team_shots
