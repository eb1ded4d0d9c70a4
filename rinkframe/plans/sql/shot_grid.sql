SELECT s.season, gc.lat_bin, gc.depth_bin, coalesce(c.n, 0) AS shots
FROM (SELECT DISTINCT season FROM half WHERE game_type = '02') s
CROSS JOIN grid_cells gc
LEFT JOIN (SELECT season, lat_bin, depth_bin, count(*) AS n FROM cells GROUP BY ALL) c
  ON c.season = s.season AND c.lat_bin = gc.lat_bin AND c.depth_bin = gc.depth_bin
