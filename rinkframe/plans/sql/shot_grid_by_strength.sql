SELECT k.season, k.strength, gc.lat_bin, gc.depth_bin, coalesce(c.n, 0) AS shots
FROM (SELECT DISTINCT h.season, s.strength
      FROM half h JOIN shots s USING (game_id, play_idx) WHERE h.game_type = '02') k
CROSS JOIN grid_cells gc
LEFT JOIN (SELECT c.season, s.strength, c.lat_bin, c.depth_bin, count(*) AS n
           FROM cells c JOIN shots s USING (game_id, play_idx) GROUP BY ALL) c
  ON c.season = k.season AND c.strength IS NOT DISTINCT FROM k.strength
 AND c.lat_bin = gc.lat_bin AND c.depth_bin = gc.depth_bin
