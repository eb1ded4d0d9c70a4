SELECT season, team, lat_bin, depth_bin, excess FROM excess_grid
