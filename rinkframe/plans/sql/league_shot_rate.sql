SELECT season, lat_bin, depth_bin, rate FROM league_rate
