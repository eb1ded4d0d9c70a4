SELECT game_id, play_idx, season, team, event_type, x, y, shot_type
FROM shots WHERE season = 2019 AND team = 'Harrow Bay Pilots'
