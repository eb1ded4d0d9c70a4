SELECT t.season, t.team, t.lat_bin, t.depth_bin,
       CASE WHEN l.rate <> 0 THEN (t.rate - l.rate) / l.rate * 100 END AS excess_pct
FROM team_rate t JOIN league_rate l USING (season, lat_bin, depth_bin)
