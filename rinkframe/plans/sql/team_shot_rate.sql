SELECT season, team, lat_bin, depth_bin, rate FROM team_rate
