SELECT DISTINCT season, team FROM half WHERE game_type = '02'
