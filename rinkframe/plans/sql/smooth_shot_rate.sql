SELECT season, team, lat_bin, depth_bin, smoothed FROM smoothed_grid
