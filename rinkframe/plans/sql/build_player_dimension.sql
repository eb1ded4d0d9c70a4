SELECT player_id, first_name, last_name, position, team_id, fetched_at FROM players
